"""Handle schema drift by converting new source fields to columns with inferred types."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from hoplake.functions.documents import (
    variant_to_json_type,
    let,
    parse_object_fields,
    object_texts,
)
from hoplake.schema import RECORD_FIELDS
from hoplake.scratch import materialize

SCALAR_TYPES = ("boolean", "bigint", "double", "string")

# Column metadata key that stores the original JSON key.
JSON_KEY = "json_key"


@dataclass
class Shape:
    """An inferred schema node: the types of the non-null values at a JSON path, and its children.

    ``inside`` maps object keys to child shapes, using None as the key for array elements.
    """

    kinds: set[str] = field(default_factory=set)
    inside: dict[str | None, "Shape"] = field(
        default_factory=lambda: defaultdict(Shape)
    )


def infer_extra_field_shapes(records: DataFrame) -> dict[date, Shape]:
    """Infer the shape of each date's unknown fields from every JSON ``record``, breadth-first."""
    shapes = defaultdict(Shape)
    kind = F.col("kind")
    value = F.col("value")
    nodes = _explode_members(
        records.withColumns({"path": F.array(), "value": F.parse_json("record")})
    )
    nodes = nodes.filter(~F.col("path")[0].isin(*RECORD_FIELDS))
    while True:
        variant_type = F.schema_of_variant(value)
        inferred_kind = F.when(variant_type == "BIGINT", "bigint").otherwise(
            variant_to_json_type(variant_type)
        )
        nodes = nodes.withColumn("kind", inferred_kind)
        nodes = materialize(nodes, "values")
        path_kinds = (
            nodes.groupBy("run_date", "path")
            .agg(F.collect_set(kind).alias("kinds"))
            .collect()
        )
        for run_date, path, kinds in path_kinds:
            shape = shapes[run_date]
            for segment in path:
                shape = shape.inside[segment]
            shape.kinds.update(kinds)
        if not any({"array", "object"} & set(row.kinds) for row in path_kinds):
            return shapes
        elements = nodes.filter(kind == "array").select(
            "run_date",
            F.array_append("path", F.lit(None).cast("string")),
            F.explode(value.try_cast("array<variant>")),
        )
        nodes = _explode_members(nodes.filter(kind == "object")).union(elements)


def typed_columns(
    fields: Column, shape: Shape, used_names: Iterable[str] = ()
) -> Iterator[Column]:
    """Yield a typed column for each key of a JSON object, given as a map of strings.

    Unlike JSON keys, column names are case-insensitive, so underscores are appended on collision.
    """
    used_names = {"", *map(str.lower, used_names)}
    for key in sorted(shape.inside):
        name = key
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        yield _cast_to_shape(fields[key], shape.inside[key]).alias(
            name, metadata={JSON_KEY: key}
        )


def flatten_scalars(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten typed columns to one row per non-null scalar: its JSON Pointer ``path`` and value."""
    typed_fields = (
        struct_field for struct_field in df.schema if JSON_KEY in struct_field.metadata
    )
    scalars = _flatten_struct(F.col("row"), typed_fields, F.lit(""))
    return df.select(*passthrough_cols, F.struct("*").alias("row")).select(
        *passthrough_cols, F.inline(scalars)
    )


def _explode_members(objects: DataFrame) -> DataFrame:
    entries = F.explode(F.col("value").try_cast("map<string, variant>"))
    members = objects.select("run_date", F.col("path").cast("array<string>"), entries)
    return members.select(
        "run_date", F.array_append("path", F.col("key")).alias("path"), "value"
    )


def _cast_to_shape(text: Column, shape: Shape) -> Column:
    """Cast ``text`` to its inferred type. Values at paths with mixed JSON types remain strings."""
    if shape.kinds == {"array"}:
        return F.transform(
            object_texts(text), lambda item: _cast_to_shape(item, shape.inside[None])
        )
    if shape.kinds == {"object"}:
        # Parquet does not support empty structs, so objects that are always empty remain maps.
        if not shape.inside:
            return parse_object_fields(text)
        return let(
            parse_object_fields(text),
            lambda fields: F.when(
                fields.isNotNull(), F.struct(*typed_columns(fields, shape))
            ),
        )
    if shape.kinds in ({"boolean"}, {"bigint"}):
        return text.cast(*shape.kinds)
    return text.cast("double") if shape.kinds - {"bigint"} == {"number"} else text


def _flatten_struct(
    struct: Column, fields: Iterable[StructField], path: Column
) -> Column:
    scalar_arrays = [_empty_scalar_array()]
    for member in fields:
        segment = "/" + member.metadata[JSON_KEY].replace("~", "~0").replace("/", "~1")
        scalar_arrays.append(
            _flatten_value(
                struct[member.name], member.dataType, F.concat(path, F.lit(segment))
            )
        )
    return F.concat(*scalar_arrays)


def _flatten_value(value: Column, data_type: DataType, path: Column) -> Column:
    if isinstance(data_type, StructType):
        return _flatten_struct(value, data_type, path)
    if isinstance(data_type, MapType):
        return _empty_scalar_array()
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        scalar_arrays = F.transform(
            value,
            lambda item, index: _flatten_value(
                item, element_type, F.concat_ws("/", path, index)
            ),
        )
        return F.coalesce(F.flatten(scalar_arrays), _empty_scalar_array())
    entry = _scalar_entry(path, **{data_type.simpleString(): value})
    return F.array_repeat(entry, value.isNotNull().cast("int"))


def _scalar_entry(path: Column, **values: Column) -> Column:
    value_cols = (
        values.get(name, F.lit(None).cast(name)).alias(f"as_{name}")
        for name in SCALAR_TYPES
    )
    return F.struct(path.alias("path"), *value_cols)


def _empty_scalar_array() -> Column:
    return F.array_repeat(_scalar_entry(F.lit("")), 0)
