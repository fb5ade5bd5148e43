"""Feature extraction for language ID: single-script words and their character n-grams."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from hoplake.llm.arrays import (
    from_raw_bytes,
    sizes_to_offsets,
    to_raw_bytes,
    run_offsets,
)

# Unicode scripts with their own id. Letters from all other scripts share one fallback id.
SCRIPTS = (
    "Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han "
    "Hangul Hebrew Hiragana Kannada Katakana Khmer Lao Latin Malayalam Mongolian Myanmar Oriya "
    "Sinhala Tamil Telugu Thaana Thai Tibetan"
).split()
_NO_SCRIPT, _OTHER_SCRIPT, _FIRST_SCRIPT = range(3)
N_SCRIPTS = _FIRST_SCRIPT + len(SCRIPTS)

NGRAM_ORDERS = 4
FEATURE_BITS = 18
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ScriptWords:
    """The words in a batch of texts, where a word is a run of letters and marks in one script.

    For each word, ``text`` is the index of its text, ``start`` and ``end`` are code point offsets
    in that text, and ``form`` is an index into ``forms``, the distinct lowercased words in UTF-32.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    form: np.ndarray
    forms: pa.LargeBinaryArray

    @classmethod
    def of(cls, texts: pa.Array) -> "ScriptWords":
        code_points = np.frombuffer(
            " ".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
        )
        script_ids = _script_id_table()[code_points]
        run_bounds = run_offsets(script_ids)
        is_word = script_ids[run_bounds[:-1]] != _NO_SCRIPT
        runs = from_raw_bytes(
            _lowercase_table()[code_points], run_bounds * code_points.itemsize
        )
        encoded = pc.dictionary_encode(runs.filter(is_word))

        start = run_bounds[:-1][is_word]
        end = run_bounds[1:][is_word]
        text_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        text_index = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(start, text_offsets))
        )
        text_start = text_offsets[text_index]
        form_index = encoded.indices.to_numpy()
        return cls(
            text_index,
            start - text_start,
            end - text_start,
            form_index,
            encoded.dictionary,
        )

    def form_scripts(self) -> np.ndarray:
        code_points, offsets = self._form_points()
        return _script_id_table()[code_points[offsets[:-1]]]

    def form_letters(self) -> np.ndarray:
        """Count the letters in each word form, excluding marks."""
        code_points, offsets = self._form_points()
        return np.diff(sizes_to_offsets(_letter_mask()[code_points])[offsets])

    def form_feature_offsets(self) -> np.ndarray:
        """Return each word form's offset into the arrays yielded by ``form_features``."""
        _, offsets = self._form_points()
        return offsets + np.arange(len(offsets))

    def form_features(self) -> Iterator[np.ndarray]:
        """For each order, yield the hashed n-grams ending at each character and each form's end."""
        code_points, offsets = self._form_points()
        padded = np.insert(code_points, offsets[1:], ord(" "))
        starts = self.form_feature_offsets()[:-1]
        hashes = np.zeros(len(padded), np.uint32)
        for order in range(NGRAM_ORDERS):
            hashes = np.roll(hashes, 1)
            hashes[starts] = order
            hashes = (
                hashes ^ (hashes >> np.uint32(15)) ^ (padded << np.uint32(2))
            ) * _GOLDEN_RATIO_32
            yield hashes >> np.uint32(32 - FEATURE_BITS)

    def _form_points(self) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_raw_bytes(self.forms)
        return data.view(np.uint32), offsets // 4


@cache
def _all_characters() -> str:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    return code_points.tobytes().decode("utf-32-le", "surrogatepass")


def _char_class_mask(character_class: str) -> np.ndarray:
    """Return a boolean mask of the code points in a regex character class."""
    mask = np.zeros(sys.maxunicode + 1, bool)
    for match in regex.finditer(
        f"{character_class}+", _all_characters(), regex.VERSION1
    ):
        mask[match.start() : match.end()] = True
    return mask


@cache
def _letter_mask() -> np.ndarray:
    return _char_class_mask(r"\p{L}")


@cache
def _script_id_table() -> np.ndarray:
    script_ids = np.where(_letter_mask(), _OTHER_SCRIPT, _NO_SCRIPT).astype(np.uint8)
    is_word_char = _letter_mask() | _char_class_mask(r"\p{M}")
    for script_id, name in enumerate(SCRIPTS, _FIRST_SCRIPT):
        script_ids[is_word_char & _char_class_mask(rf"\p{{Script={name}}}")] = script_id
    return script_ids


@cache
def _lowercase_table() -> np.ndarray:
    """Map each code point to a single lowercase code point, so text offsets are preserved."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for upper in np.flatnonzero(_char_class_mask(r"[\p{Lu}\p{Lt}]")):
        code_points[upper] = ord(chr(upper).lower()[0])
    return code_points
