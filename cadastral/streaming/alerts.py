"""Alerts for companies that become target companies while files keep arriving.

A company becomes a target at the first moment when its rows with the target
size, times its partner rows, exceed the threshold.  That moment depends only
on the earliest arrival times on either side, so a few times per company are all
the state that a stream of any length needs.  Spark keeps it, writes only what a
batch changes, and restores it after a stop.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cadastral.operators.indicators import TARGET_MIN_PARTNERS, TARGET_SIZE
from cadastral.schemas import COMPANIES, ENTITIES
from cadastral.sources.landing import file_lines, parse_records, routed_files

ALERT_SCHEMA = "cnpj string, alerted_at timestamp"
_TIMES = "cnpj string, side string, times array<bigint>"


def record_times(files: DataFrame, size_code: str = TARGET_SIZE) -> DataFrame:
    """``cnpj, side, micros`` of every record that counts towards a target: company rows of ``size_code``
    and all partner rows, with their file's arrival time."""
    lines = file_lines(routed_files(files).select("path", "table", "modification_time", "content"))
    lines = lines.select("table", F.unix_micros("modification_time").alias("micros"), "line")
    parts = []
    for name, entity in ENTITIES.items():
        rows = parse_records(lines.where(F.col("table") == name), entity).where(F.col("cnpj_basico").isNotNull())
        if entity is COMPANIES:
            rows = rows.where(F.col("porte_da_empresa") == size_code)
        parts.append(rows.select(F.col("cnpj_basico").alias("cnpj"), F.col("table").alias("side"), "micros"))
    return parts[0].unionAll(parts[1])


def first_target_time(companies: list[int], partners: list[int], min_partners: int) -> int | None:
    """When company rows times partner rows first exceeded ``min_partners``, from both sides' sorted arrival times."""
    moments = [max(companies[n - 1], partners[min_partners // n]) for n in range(1, min_partners + 2)
               if n <= len(companies) and min_partners // n < len(partners)]
    return min(moments, default=None)


def _earliest(count: int):
    """Reduce a slice of records to the ``count`` earliest times per company and side, so that a company with very
    many partners sends few rows on."""
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first = batch.sort_values("micros").groupby(["cnpj", "side"], sort=False).head(count)
            yield first.groupby(["cnpj", "side"], sort=False)["micros"].apply(list).rename("times").reset_index()
    return reduce


def target_alerts(files: DataFrame, size_code: str = TARGET_SIZE, min_partners: int = TARGET_MIN_PARTNERS) -> DataFrame:
    """One row ``cnpj, alerted_at`` per company, when the stream ``files`` first makes it a target company.

    ``alerted_at`` is the arrival time of the file that did.  Files must come in order of
    arrival; how many come at a time makes no difference, nor does whether companies or
    partners come first.  Counts only grow, so an alert is never withdrawn or repeated."""
    count = min_partners + 1

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        companies, partners, alerted = state.get if state.exists else ([], [], False)
        if alerted:
            return
        times = {COMPANIES.table: list(companies)}
        partners = list(partners)
        for batch in batches:
            for side, found in zip(batch["side"], batch["times"]):
                (times[side] if side in times else partners).extend(int(time) for time in found)
        companies, partners = sorted(times[COMPANIES.table])[:count], sorted(partners)[:count]
        moment = first_target_time(companies, partners, min_partners)
        # an alerted company needs no times any more
        state.update(([], [], True) if moment is not None else (companies, partners, False))
        if moment is not None:
            yield pd.DataFrame({"cnpj": [key[0]], "alerted_at": pd.to_datetime([moment], unit="us", utc=True)})

    return (record_times(files, size_code).mapInPandas(_earliest(count), _TIMES).groupBy("cnpj")
            .applyInPandasWithState(update, ALERT_SCHEMA, "companies array<bigint>, partners array<bigint>, alerted boolean",
                                    "append", GroupStateTimeout.NoTimeout))


def start_alert_stream(files: DataFrame, alerts_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Add the alerts of :func:`target_alerts` to the Parquet table ``alerts_dir`` as files arrive.

    Spark's file sink records which batches it has committed.  Together with the
    checkpoint that stores every alert exactly once, also across stops and restarts."""
    writer = (target_alerts(files).writeStream.format("parquet").outputMode("append")
              .option("path", alerts_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stored_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """The alerts stored so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts_dir)
