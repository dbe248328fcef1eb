"""Hour-of-day expressions: dayparts, cyclical encoding and synthetic hours."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours 0..6 inclusive count as night for the night share.
NIGHT_LAST_HOUR = 6
# The hour used when a request does not give one.
DEFAULT_HOUR = 12
# Seed of the synthetic hours.
HOUR_SEED = 42


def daypart(hour: Column) -> Column:
    """Dashboard daypart bands: 0-6 Night, 7-11 Morning, 12-17 Afternoon, 18-20 Evening, else Night."""
    return (
        F.when(hour.between(0, 6), "Night")
        .when(hour.between(7, 11), "Morning")
        .when(hour.between(12, 17), "Afternoon")
        .when(hour.between(18, 20), "Evening")
        .otherwise("Night")
    )


def hour_sin(hour: Column) -> Column:
    return F.sin(F.lit(2.0 * math.pi) * hour.cast("double") / F.lit(24.0))


def hour_cos(hour: Column) -> Column:
    return F.cos(F.lit(2.0 * math.pi) * hour.cast("double") / F.lit(24.0))


def is_night(hour: Column) -> Column:
    return hour.between(0, NIGHT_LAST_HOUR)


# Synthetic hours.
#
# A station count stands for ``w`` incidents without times.  Each incident draws
# an hour of its own that depends only on (seed, report_id, category, seq), so
# the hours do not change with the partitioning.


def synthetic_hour(report_id: Column, category: Column, seq: Column, seed: int = HOUR_SEED) -> Column:
    """Hour of incident ``seq`` (1-based) of a station count."""
    return F.pmod(F.xxhash64(F.lit(seed), report_id, category, seq.cast("bigint")), F.lit(24)).cast("int")


def synthetic_hour_sums(report_id: Column, category: Column, w: Column, seed: int = HOUR_SEED, chunk: int = 4096) -> Column:
    """struct<n, sum, sumsq, night> of the hours of ``w`` incidents; zeros where ``w`` is null or below 1.

    Equals aggregating ``synthetic_hour`` over seq = 1..w without a row per incident.
    At most ``chunk`` incidents are listed at a time, however large the count.
    """
    count = F.greatest(F.coalesce(w.cast("bigint"), F.lit(0)), F.lit(0)).cast("bigint")
    zero = F.lit(0).cast("bigint")

    start = F.struct(count.alias("n"), zero.alias("sum"), zero.alias("sumsq"), zero.alias("night"))

    def add_hour(sums: Column, hour: Column) -> Column:
        return F.struct(
            sums["n"].alias("n"),
            (sums["sum"] + hour).alias("sum"),
            (sums["sumsq"] + hour * hour).alias("sumsq"),
            (sums["night"] + is_night(hour).cast("bigint")).alias("night"),
        )

    def add_chunk(sums: Column, first: Column) -> Column:
        seqs = F.sequence(first, F.least(first + F.lit(chunk - 1), count))
        return F.aggregate(F.transform(seqs, lambda seq: synthetic_hour(report_id, category, seq, seed)), sums, add_hour)

    firsts = F.sequence(F.lit(1).cast("bigint"), F.greatest(count, F.lit(1).cast("bigint")), F.lit(chunk).cast("bigint"))
    return F.when(count > 0, F.aggregate(firsts, start, add_chunk)).otherwise(start)


def hour_stats_from_sums(n: Column, total: Column, total_sq: Column, night: Column) -> dict[str, Column]:
    """Mean, sample deviation (0 for one incident) and night share from sums.

    The variance numerator n*sumsq - sum^2 is computed exactly in decimal.
    """
    dn = n.cast("decimal(38,0)")
    numer = dn * total_sq.cast("decimal(38,0)") - total.cast("decimal(38,0)") * total.cast("decimal(38,0)")
    var = numer.cast("double") / (n.cast("double") * (n.cast("double") - F.lit(1.0)))
    return {
        "mean_hour": F.when(n > 0, total.cast("double") / n.cast("double")),
        "std_hour": F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).when(n == 1, F.lit(0.0)),
        "night_prop": F.when(n > 0, night.cast("double") / n.cast("double")).otherwise(F.lit(0.0)),
    }
