"""Content-addressed WARC archive that deduplicates payloads and stores headers verbatim."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from tabmill.llm import sieve, warc
from tabmill.operators.joins import SALT_COLUMN, join_with_known_sizes, salt_hot_keys
from tabmill.scratch import materialize, materialized

_TABLE_SCHEMAS = {
    "headers": "address binary, serial long, header binary",
    "payloads": "address binary, payload binary",
}


@dataclass(frozen=True)
class Archive:
    """Parquet tables ``headers`` and ``payloads`` under ``root``, joined on ``address``, the payload's SHA-256 hash.

    Integrity is checked on both write and read: payloads with the same address are compared byte by byte before
    deduplication, and payloads are rehashed when read. A mismatch or a missing payload raises an error.
    """

    spark: SparkSession
    root: str

    @classmethod
    def create(cls, records: DataFrame, root: str) -> "Archive":
        """Write rows of ``serial``, ``header`` and ``payload`` to a new archive directory.

        ``serial`` orders records with identical payloads. Only duplicate payloads are shuffled, and each task emits at
        most one copy of each. Null headers and payloads are stored as empty bytes, duplicate rows are preserved, and
        other columns are ignored. Empty input creates an empty archive.
        """
        archive = cls(records.sparkSession, root)
        binary_cols = [
            coalesce(name, lit(b"")).alias(name) for name in ("header", "payload")
        ]
        records = records.select(col("serial").cast("long"), *binary_cols).withColumn(
            "address", _payload_hash()
        )
        archive._write("headers", records.select("address", "serial", "header"))

        payloads = records.select("address", "payload")
        with materialized(
            archive.headers()
            .groupBy("address")
            .count()
            .filter("count > 1")
            .drop("count")
        ) as duplicates:
            least = F.min("payload")
            greatest = F.max("payload")
            verified = when(least == greatest, least).otherwise(
                raise_error("Different payloads share an address.")
            )
            deduplicated = (
                sieve.bloom_semi_join(payloads, duplicates, "address")
                .groupBy("address")
                .agg(verified)
            )
            archive._write(
                "payloads",
                sieve.bloom_anti_join(payloads, duplicates, "address").union(
                    deduplicated
                ),
            )
        return archive

    def headers(self) -> DataFrame:
        """Return the headers table, with one row per stored record."""
        return self._read("headers")

    def payloads(self) -> DataFrame:
        """Return the payloads table, with one row per distinct payload."""
        return self._read("payloads")

    def records(self) -> DataFrame:
        """Reconstruct the stored records byte for byte."""
        return self._with_payloads(self.headers())

    def deduplicated_records(self) -> DataFrame:
        """Return the records with duplicate responses converted to WARC revisit records.

        For each payload, the response with the highest ``serial`` is kept in full, and the rest become revisits that
        refer to it and have no payload. A null serial ranks lowest, and ties go to the greater header. Identical
        records count as one capture and are returned once. Other record types pass through unchanged.
        """
        is_response = warc.field("WARC-Type").eqNullSafe("response")
        responses = self.headers().filter(is_response)
        others = self.headers().filter(~is_response)
        latest = F.max(struct("serial", "header")).header.alias("original")
        originals = (
            responses.groupBy("address")
            .agg(latest, count("*").alias("captures"))
            .filter("captures > 1")
        )
        joined = join_with_known_sizes(
            responses.distinct(), materialize(originals), ["address"], "captures"
        )
        is_revisit = (col("header") != col("original")).eqNullSafe(True)
        revisits = joined.filter(is_revisit).select(
            "serial", warc.build_revisit_header("header", "original"), lit(b"")
        )
        # Only one response remains per address, so this join has no hot keys.
        captures = _verify_payloads(
            joined.filter(~is_revisit).join(self.payloads(), "address", "left")
        ).union(revisits)
        return (
            captures
            if others.isEmpty()
            else captures.union(self._with_payloads(others.distinct()))
        )

    def _with_payloads(self, headers: DataFrame) -> DataFrame:
        headers, payloads = salt_hot_keys(headers, self.payloads(), ["address"])
        return _verify_payloads(
            headers.join(payloads, ["address", SALT_COLUMN], "left")
        )

    def _write(self, table: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.root}/{table}", compression="zstd")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(_TABLE_SCHEMAS[table]).parquet(
            f"{self.root}/{table}"
        )


def _payload_hash() -> Column:
    return unhex(sha2("payload", 256))


def _verify_payloads(records: DataFrame) -> DataFrame:
    error_message = concat(lit("The payload is missing or damaged: "), F.hex("address"))
    payload = when(_payload_hash() == col("address"), col("payload")).otherwise(
        raise_error(error_message)
    )
    return records.select("serial", "header", payload.alias("payload"))
