"""Correlation between a host's request count and the bytes sent to it.

All statistics are computed over hosts, not over requests. Requests with a null host are ignored,
and a null size counts as zero bytes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    covar_pop,
    lit,
    max_by,
    min_by,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from linemill.analyses.traffic import host_volumes, with_day
from linemill.functions.statistics import pearson, has_multiple_values
from linemill.storage.scratch import store

REPORTED_DECIMALS = 6


def correlation_aggregates() -> list[Column]:
    """Return `r` and `r2` over host volumes to six decimals; null if either metric is constant."""
    r = pearson(F.col("requests"), F.col("total_bytes"))
    return [
        F.round(r, REPORTED_DECIMALS).alias("r"),
        F.round(r * r, REPORTED_DECIMALS).alias("r2"),
    ]


def request_byte_correlation(requests: DataFrame) -> DataFrame:
    """Return one row with `r` and `r2`, computed in a single scan without a join.

    Bytes are summed as doubles, which is exact up to 9 petabytes per host and cannot overflow.
    """
    sizes = requests.select("host", F.col("bytes").cast("double"))
    return host_volumes(sizes).agg(*correlation_aggregates())


def moment_terms() -> dict[str, Column]:
    """Return the squares and product of x (requests) and y (bytes). These can overflow a bigint."""
    x = F.col("requests").cast("double")
    y = F.col("total_bytes").cast("double")
    return {"xx": x * x, "yy": y * y, "xy": x * y}


def moment_sums() -> list[Column]:
    """Return the six aggregates over host volumes needed to compute Pearson's r."""
    return [
        count("*").alias("hosts"),
        F.sum("requests").alias("sum_x"),
        F.sum("total_bytes").alias("sum_y"),
        *(F.sum(term).alias(f"sum_{name}") for name, term in moment_terms().items()),
    ]


def daily_correlation(requests: DataFrame) -> DataFrame:
    """Return the six moment sums and the unrounded `r` and `r2` per `day`."""
    r = pearson(F.col("requests"), F.col("total_bytes"))
    by_day = host_volumes(with_day(requests), "day").groupBy("day")
    return by_day.agg(*moment_sums(), r.alias("r"), (r * r).alias("r2"))


def bytes_regression(requests: DataFrame) -> DataFrame:
    """Return each host's volumes, the least-squares fit over all hosts, and `expected_bytes`."""
    x, y = F.col("requests"), F.col("total_bytes")
    slope = when(has_multiple_values(x), try_divide(covar_pop(x, y), var_pop(x)))
    hosts = store(
        host_volumes(requests), slope=slope, intercept=avg(y) - slope * avg(x)
    )
    coefficients = {
        name: lit(value).cast("double") for name, value in hosts.metrics.items()
    }
    expected_bytes = F.col("intercept") + F.col("slope") * x
    return hosts.df.withColumns(coefficients).withColumn(
        "expected_bytes", expected_bytes
    )


def host_influence(requests: DataFrame) -> DataFrame:
    """Return each host's volumes and its leave-one-out correlation, `r_without`.

    Each host's contribution is subtracted from the global moments. This would cause catastrophic
    cancellation for a host that accounts for nearly all of the variance, but only a host with a
    metric's minimum or maximum can do so. For those four, r is computed directly over the others.
    """
    x = F.col("requests")
    y = F.col("total_bytes")
    host = F.col("host")
    hosts = store(
        host_volumes(requests),
        extremes=array(*(agg(host, col) for agg in (min_by, max_by) for col in (x, y))),
    )
    extreme_hosts = sorted(
        {name for name in hosts.metrics["extremes"] if name is not None}
    )
    n = count("*")
    stats = hosts.df.agg(
        (has_multiple_values(x) & has_multiple_values(y)).alias("varied"),
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
        (n * var_pop(x)).alias("xx"),
        (n * var_pop(y)).alias("yy"),
        (n * covar_pop(x, y)).alias("xy"),
        array(*(pearson(when(host != name, x), y) for name in extreme_hosts)).alias(
            "direct"
        ),
    ).first()
    if not stats.varied:
        return hosts.df.withColumn("r_without", lit(None).cast("double"))

    dx, dy = x - stats.mean_x, y - stats.mean_y
    weight = hosts.rows / (hosts.rows - 1)
    sum_squares_product = (stats.xx - weight * dx * dx) * (stats.yy - weight * dy * dy)
    r_without = try_divide(stats.xy - weight * dx * dy, sqrt(sum_squares_product))
    for name, direct_r in zip(extreme_hosts, stats.direct):
        r_without = when(host == name, direct_r).otherwise(r_without)
    return hosts.df.withColumn("r_without", r_without)
