"""Company upsert from ticker-directory entries.

Entries apply one at a time in landing order: an entry sets its company's
ticker (upper-cased, white space kept) and name, unless another company holds
that ticker at that moment; then it is a conflict and is ignored.  A company
releases its ticker when it takes another, so the last share class wins.

Whether an entry applies depends on earlier entries alone: on the last claim of its
ticker that applied, and on whether that company has taken another ticker since.  So
first all entries count as applied, then windows per company and per ticker find the
conflicts that this implies, and so on until nothing changes.  Each round settles the
entries whose predecessors are settled; directories settle in a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.sources.directory import ticker_directory_scan


def directory_entries(ticker_directory: DataFrame) -> DataFrame:
    scan = ticker_directory_scan(ticker_directory)
    keys = ticker_directory.select(
        "landed_at", F.col("entry_key"), F.col("entry_key").try_cast("long").alias("entry_pos")
    ).dropDuplicates(["landed_at", "entry_key"])
    return scan.dropDuplicates(["landed_at", "entry_pos"]).join(
        keys, ["landed_at", "entry_pos"]
    ).withColumn("ticker_u", F.upper("ticker"))


def with_holders(entries: DataFrame) -> DataFrame:
    """``entries`` with ``holder_cik``: the other company that held the ticker when the
    entry came, so that it was ignored; NULL for entries that applied.

    Every round is written with a reliable checkpoint, so plans never nest.
    """
    rounds = entries.withColumn("at", F.struct("landed_at", "entry_pos")).withColumn("holder_cik", F.lit(None).cast("long"))
    next_of_company = F.lead("at").over(Window.partitionBy("cik", F.col("holder_cik").isNull()).orderBy("at"))
    earlier_claims = Window.partitionBy("ticker_u").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    claim = F.when(F.col("holder_cik").isNull(), F.struct("cik", "until"))
    held = (F.col("claim.cik") != F.col("cik")) & (F.col("claim.until").isNull() | (F.col("claim.until") > F.col("at")))
    while True:
        rounds = (
            rounds.withColumn("until", next_of_company)
            .withColumn("claim", F.last(claim, ignorenulls=True).over(earlier_claims))
            .withColumn("holder", F.when(held, F.col("claim.cik")))
            .select(*entries.columns, "at", F.col("holder").alias("holder_cik"),
                    (~F.col("holder").eqNullSafe(F.col("holder_cik"))).alias("changed"))
            .checkpoint()
        )
        if rounds.where("changed").isEmpty():
            return rounds.drop("changed")
        rounds = rounds.drop("changed")


def directory_sync(ticker_directory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(companies, conflicts) after applying every directory entry in order."""
    entries = with_holders(directory_entries(ticker_directory))
    last = F.max_by(F.struct(F.col("ticker_u").alias("ticker"), "name"), "at").alias("last")
    companies = entries.where("holder_cik IS NULL").groupBy("cik").agg(last).select("cik", "last.ticker", "last.name")
    conflicts = entries.where("holder_cik IS NOT NULL").select(
        "landed_at", "entry_key", "cik", F.col("ticker_u").alias("ticker"), "holder_cik"
    )
    return companies, conflicts


def company_upsert(ticker_directory: DataFrame) -> DataFrame:
    """cik, ticker, name of every company with at least one applied entry."""
    return directory_sync(ticker_directory)[0]


def ticker_conflicts(ticker_directory: DataFrame) -> DataFrame:
    """Directory entries ignored because another company held the ticker then."""
    return directory_sync(ticker_directory)[1]
