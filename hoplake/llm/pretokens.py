"""Pre-tokenization: split text into the spans within which byte-level BPE may merge."""

from functools import cache

import numpy as np
import regex
import tiktoken

# Character classes that split patterns distinguish. Placeholders must not occur in a contraction.
_CLASS_PLACEHOLDERS = {r"\p{L}": "x", r"\p{N}": "0"}
_OTHER_PLACEHOLDER = "#"
_N_CODE_POINTS = 0x110000


class Pretokenizer:
    """Split text into regex matches, using tiktoken's classification of letters and digits.

    Regex engines use different Unicode versions. Characters that they classify differently are
    replaced with placeholders for matching, so a model gets the token ids it was trained on.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._stand_ins = _stand_ins()

    def __call__(self, text: str) -> list[str]:
        codes = _to_code_points(text)
        placeholders = self._stand_ins.take(codes)
        if not placeholders.any():
            return self._pattern.findall(text, concurrent=False)
        matches = self._pattern.finditer(
            _from_code_points(np.where(placeholders, placeholders, codes))
        )
        return [text[match.start() : match.end()] for match in matches]


@cache
def _stand_ins() -> np.ndarray:
    """Build a lookup table from code point to placeholder code point, or 0 if none is needed."""
    characters = _from_code_points(np.r_[:0xD800, 0xE000:_N_CODE_POINTS])
    byte_ranks = {bytes([value]): value for value in range(256)}
    regex_classes, tiktoken_classes = np.full(
        (2, _N_CODE_POINTS), ord(_OTHER_PLACEHOLDER), np.uint8
    )
    for pattern, placeholder in _CLASS_PLACEHOLDERS.items():
        # tiktoken drops text that the pattern does not match, so encoding acts as a filter.
        encoding = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        tiktoken_classes[
            _to_code_points(bytes(encoding.encode_ordinary(characters)).decode())
        ] = ord(placeholder)
        regex_classes[
            _to_code_points("".join(regex.findall(f"{pattern}+", characters)))
        ] = ord(placeholder)
    return np.where(regex_classes == tiktoken_classes, 0, tiktoken_classes)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _from_code_points(code_points: np.ndarray) -> str:
    return code_points.astype("<u4").tobytes().decode("utf-32-le")
