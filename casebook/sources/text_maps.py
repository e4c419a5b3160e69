"""JSON maps from payment id to text, used by services to look up search hits."""

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.sources import files

ENTRIES_PER_FILE = 20_000


def write_text_map(entries: DataFrame, path: str, n_entries: int) -> None:
    """Write `n_entries` or fewer (`transaction_id`, `text`) rows as `*.json` files, one id-to-text object per file.

    A single object would force all data through one task, so ids are hash-partitioned across
    files. The full map is the union of the files.
    """
    spark = entries.sparkSession
    n_files = n_entries // ENTRIES_PER_FILE + 1
    buckets = entries.groupBy(F.pmod(F.xxhash64("transaction_id"), F.lit(n_files)))
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(F.col("transaction_id").cast("string"), "text"))
    )
    json_df = buckets.agg(
        F.to_json(F.map_from_entries(sorted_entries)).alias("object")
    ).select("object")
    json_df.write.option("maxRecordsPerFile", 1).text(path)
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    for status in fs.listStatus(hadoop_path):
        if (name := status.getPath().getName()).endswith(".txt") and status.getLen():
            files.rename(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.json"
            )


def read_text_map(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_text_map` as (`id_key`, `text`) rows."""
    lines = spark.read.text(path)
    return lines.select(
        F.explode(F.from_json("value", "map<string,string>")).alias("id_key", "text")
    )


def read_map_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Read one row per JSON file in `directory`: `file_name`, `map_json`, and the modification time as `map_id`."""
    content = F.coalesce(
        F.try_validate_utf8(F.col("file_bytes").cast("string")), F.lit("")
    )
    documents = files.read_whole_files(spark, [directory], "*.json")
    return documents.select(
        F.unix_micros("modified").alias("map_id"),
        "file_name",
        content.alias("map_json"),
    )


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with U+FFFD. JSON can escape them, but UTF-8 can't encode them."""
    return (
        text
        if text.isascii()
        else text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
    )


def _parse_string_entries(document: str) -> list[tuple[str, str]] | None:
    try:
        parsed = json.loads(
            document,
            object_pairs_hook=tuple,
            parse_int=float,
            parse_constant=_reject_json_constant,
        )
    except (ValueError, RecursionError):
        return None
    if not isinstance(parsed, tuple):
        return None
    return [
        (_replace_lone_surrogates(key), _replace_lone_surrogates(value))
        for key, value in parsed
        if isinstance(value, str)
    ]


def parse_map_documents(documents: DataFrame) -> DataFrame:
    """Replace `map_json` with its string-valued `entries` in order, or null if it isn't exactly one JSON object.

    Avoids `from_json`, which accepts trailing data and coerces numbers to strings.
    """
    entries_type = pa.list_(pa.struct([("id_key", pa.string()), ("text", pa.string())]))

    @F.arrow_udf("array<struct<id_key:string,text:string>>")
    def parse_entries(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_string_entries(text) for text in texts.to_pylist()], entries_type
        )

    # Mark the UDF nondeterministic so Spark parses once instead of duplicating the call in a downstream filter.
    return documents.withColumn(
        "entries", parse_entries.asNondeterministic()("map_json")
    ).drop("map_json")


def get_latest_entries(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate by `id_key`, keeping the last entry from the latest document containing that key.

    `transaction_id` is null unless the key is a canonical decimal integer (e.g. `12`, but not `0012`).
    """
    entries = parsed_df.select(
        "map_id", F.posexplode("entries").alias("position", "entry")
    )
    latest_df = entries.groupBy(F.col("entry.id_key").alias("id_key")).agg(
        F.max_by("entry.text", F.struct("map_id", "position")).alias("text"),
        F.max("map_id").alias("map_id"),
    )
    numeric_id = F.col("id_key").try_cast("long")
    transaction_id = F.when(numeric_id.cast("string") == F.col("id_key"), numeric_id)
    return latest_df.select(
        "id_key", transaction_id.alias("transaction_id"), "text", "map_id"
    )
