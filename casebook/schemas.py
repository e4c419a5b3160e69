"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DIMENSION = 384


class SchemaError(ValueError):
    """Raised when an input column is missing or has an incompatible type."""


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIME = TimestampNTZType()
_VECTOR = ArrayType(FloatType())

TRANSACTIONS = _schema(
    transaction_id=_LONG,
    user_id=_LONG,
    amount=_DOUBLE,
    category=_STRING,
    txn_ts=_TIME,
    country=_STRING,
    device_type=_STRING,
    is_fraud=_INT,
)
FEED = StructType(
    _schema(delivery_id=_LONG, received_ts=_TIME).fields + TRANSACTIONS.fields
)
VECTOR_INDEX = _schema(
    transaction_id=_LONG, text=_STRING, embedding=_VECTOR, encoder=_STRING
)
STAGED_VECTORS = _schema(
    transaction_id=_LONG,
    text=_STRING,
    embedding=ArrayType(_DOUBLE),
    batch_id=_LONG,
    row_no=_LONG,
)
WIDE_VECTORS = _schema(
    transaction_id=_LONG, **{f"emb_{i}": FloatType() for i in range(DIMENSION)}
)
BATCH_FILES = _schema(file_name=_STRING, file_bytes=BinaryType())
TEXT_MAPS = _schema(map_id=_LONG, map_json=_STRING)
REQUESTS = _schema(request_id=_LONG, submitted_ts=_TIME, text=_STRING, verdict=_INT)
QUERY_VECTORS = _schema(
    query_id=_LONG, text=_STRING, embedding=_VECTOR, encoder=_STRING
)
ANSWERS = _schema(answer_id=_LONG, request_id=_LONG, prompt=_STRING, raw_output=_STRING)
PAIRS = _schema(pair_id=_LONG, text1=_STRING, text2=_STRING, label=_DOUBLE)

# Maps each declared type to the narrower types that can be safely upcast to it.
_WIDENABLE_FROM = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "array<double>": {"array<float>"},
}


def subset(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named columns, in the given order."""
    return StructType([schema[name] for name in names])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name, reordering and casting them to match `schema`.

    Drops extra columns and upcasts narrower numeric types. Raises `SchemaError` for a missing
    column or incompatible type, which a plain read with the schema would silently turn into nulls.
    """
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {data_type}"
        for name, data_type in expected_types.items()
        if actual_types.get(name)
        not in {data_type, *_WIDENABLE_FROM.get(data_type, ())}
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    if df.dtypes == list(expected_types.items()):
        return df
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in expected_types.items()
        )
    )
