"""Reach, cadence and trend statistics across all accounts.

Every aggregate is keyed (partial aggregation on the mappers) or works on
one-row-per-account tables; grand totals are one-row aggregates joined on a
constant key, and global ranks use the range-partitioned ``rank_within``.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import factorial, pi

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replyscope.functions import guarded_ratio, id_num, status_num, utc_wall_clock
from replyscope.operators.decisions import reach_fraction
from replyscope.operators.ranking import best_row, rank_within, top_k
from replyscope.schemas import LOG_COLS

PROFILE_METRICS = ["favorite_count", "retweet_count", "reply_count", "followers_count", "statuses_count"]


def _with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row through a constant-key broadcast join."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(total.withColumn("_one", F.lit(1))), "_one", "inner"
    ).drop("_one")


def posts_per_account(log: DataFrame) -> DataFrame:
    """Rows per account, ranked largest first (ties by handle)."""
    counts = log.groupBy("user").agg(F.count(F.lit(1)).alias("n"))
    return rank_within(counts, [], [("n", "desc"), ("user", "asc")]).select("user", "n", "rank")


def distinct_values(log: DataFrame, column: str = "user") -> DataFrame:
    """Distinct non-null values of one column, ranked in byte order."""
    values = log.select(F.col(column).cast("string").alias("value")).filter(F.col("value").isNotNull()).distinct()
    return rank_within(values, [], [("value", "asc")]).select("value", "rank")


def flagged_counts(log: DataFrame, account_info: DataFrame, threshold: float = 0.0001) -> DataFrame:
    """Log rows per account, engagement and reach flag; rows whose fraction is null are dropped.

    Rows are counted before the follower counts are joined, so the rows of
    a very active account never meet in one task.
    """
    engaged = log.groupBy("user", (F.col("favorite_count") + F.col("retweet_count")).alias("_den")).agg(
        F.count(F.lit(1)).alias("n"))
    reached = reach_fraction(F.col("_den"), F.col("followers_count")) >= F.lit(threshold)
    return engaged.join(account_info.select("user", "followers_count"), "user", "left").select(
        "user", reached.cast("int").alias("ratio_den_exc"), "n").filter(F.col("ratio_den_exc").isNotNull())


def count_share(log: DataFrame, account_info: DataFrame, by: Sequence[str] = ("user", "ratio_den_exc"),
                threshold: float = 0.0001) -> DataFrame:
    """Rows per account, reach flag or both as a share of all flagged rows (the grand total)."""
    counts = flagged_counts(log, account_info, threshold).groupBy(*by).agg(F.sum("n").alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    return _with_total(counts, total).select(
        *by, "n", (F.col("n") / F.col("_total")).alias("frac"))


def reach_share_pivot(log: DataFrame, account_info: DataFrame, accounts: DataFrame,
                      threshold: float = 0.0001) -> DataFrame:
    """Each account's share of rows below and above the reach threshold, with its attributes."""
    def share(flag: int) -> Column:
        return F.sum(F.when(F.col("ratio_den_exc") == flag, F.col("n")).otherwise(0)) / F.sum("n")

    shares = flagged_counts(log, account_info, threshold).groupBy("user").agg(
        share(0).alias("share_0"), share(1).alias("share_1"))
    attrs = accounts.select("user", "employer", "category1", "category2", "user_tone", "audience_tone",
                            "toscrape", "topost")
    joined = shares.join(attrs, "user", "left")
    category = F.when(F.col("category1").isNull(), F.lit(None).cast("string")).when(
        F.col("category1") == "politics", F.lit("politics")).otherwise(F.lit("non-politics"))
    return joined.select("user", "share_0", "share_1", "employer", category.alias("category1"), "category2",
                         "user_tone", "audience_tone", "toscrape", "topost")


def right_closed_bin(x: Column, width: Column | float) -> Column:
    """Index k of the bin (k - 0.5) w < x <= (k + 0.5) w."""
    w = width if isinstance(width, Column) else F.lit(float(width))
    return F.ceil(x / w - F.lit(0.5))


def share_histogram(pivot: DataFrame, width: float = 0.1,
                    facets: Sequence[str] = ("category1", "user_tone", "audience_tone")) -> DataFrame:
    """Histogram of the above-threshold share per facet value; a null value is its own group."""
    stacked = pivot.select(
        F.col("share_1").alias("x"),
        F.inline(F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("facet_value"))
                           for f in facets])),
    )
    k = right_closed_bin(F.col("x"), width)
    return stacked.filter(F.col("x").isNotNull()).groupBy("facet", "facet_value", k.alias("_k")).agg(
        F.count(F.lit(1)).alias("count")
    ).select("facet", "facet_value", (F.col("_k") * F.lit(width)).alias("bin_center"), "count")


def account_profile(log: DataFrame, account_info: DataFrame) -> DataFrame:
    """Per account: mean counts, audience, cadence and the ratio of mean replies to mean engagement.

    Cadence divides the posting span in hours by the row count (not n - 1);
    accounts whose ratio is 0/0 are dropped, infinite ones kept.  The log
    is aggregated per account before the profile facts are joined: the
    mean of an account's follower count over its rows is that count, so
    the large log never meets the dimension table.
    """
    span = (F.unix_micros(F.max("created_at")) - F.unix_micros(F.min("created_at"))) / F.lit(3.6e9)
    per_user = log.groupBy("user").agg(
        (span / F.count(F.lit(1))).alias("hour_between"),
        *[F.avg(c).alias(c) for c in ("favorite_count", "retweet_count", "reply_count")],
    )
    info = account_info.select(
        "user", F.col("followers_count").cast("double").alias("followers_count"),
        F.col("statuses_count").cast("double").alias("statuses_count"))
    prof = per_user.join(info, "user", "left")
    ratio = guarded_ratio(F.col("reply_count"), F.col("retweet_count") + F.col("favorite_count"))
    return prof.withColumn("ratio", ratio).filter(F.col("ratio").isNotNull()).select(
        "user", "hour_between", *PROFILE_METRICS, "ratio")


def profile_long(profile: DataFrame) -> DataFrame:
    """Melt the five mean counts into (metric, value) rows; nulls stay."""
    return profile.select(
        "user", "hour_between", "ratio",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                           for m in PROFILE_METRICS])),
    )


def profile_wide(long: DataFrame) -> DataFrame:
    """Spread melted profile rows back to one row per account."""
    return long.groupBy("user", "hour_between", "ratio").pivot("metric", PROFILE_METRICS).agg(
        F.first("value")).select("user", "hour_between", *PROFILE_METRICS, "ratio")


def account_leaderboard(profile: DataFrame, only_above_one: bool = False, descending: bool = True) -> DataFrame:
    """Accounts ranked by their reply ratio, with rounded display values."""
    order = [("ratio", "desc"), ("user", "asc")] if descending else [("ratio", "asc"), ("user", "desc")]
    ranked = rank_within(profile, [], order)
    out = ranked.select(
        "user", "rank",
        F.bround("ratio", 5).alias("ratio"),
        F.bround("hour_between", 1).alias("hour_between"),
        *[F.bround(m, 0).alias(m) for m in PROFILE_METRICS],
    )
    return out.filter(F.col("ratio") > 1) if only_above_one else out


def metric_log_histogram(long: DataFrame, bins: int = 10) -> DataFrame:
    """Per metric, counts in ``bins`` log10 bins on one range shared by all metrics."""
    pts = long.filter(F.col("value") > 0).select("metric", F.log10("value").alias("x"))
    span = pts.agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    with_w = _with_total(pts, span).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins - 1))
    center = F.when(F.col("_w") == 0, F.col("x")).otherwise(
        right_closed_bin(F.col("x"), F.col("_w")) * F.col("_w"))
    return with_w.groupBy("metric", center.alias("bin_center")).agg(F.count(F.lit(1)).alias("count"))


def cadence_points(leaderboard: DataFrame, max_hours: float = 24.0, max_ratio: float = 1.0,
                   min_followers: float = 1e6) -> DataFrame:
    """Large accounts posting at least daily with a ratio below one: x = cadence, y = ratio."""
    return leaderboard.filter(
        (F.col("hour_between") < max_hours) & (F.col("ratio") < max_ratio) & (F.col("followers_count") > min_followers)
    ).select(F.col("hour_between").alias("x"), F.col("ratio").alias("y"))


def cadence_trend_linear(points: DataFrame) -> DataFrame:
    """Ordinary least-squares line of y on x, with the squared correlation.

    Built from sums of squares so that degenerate inputs give nulls
    instead of a division by zero.
    """
    x, y = F.col("x"), F.col("y")
    agg = points.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_sxx(y, x).alias("_sxx"),
        F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"),
        F.countDistinct(x).alias("_dx"),
    )
    ok = F.col("_dx") >= 2
    r2 = F.when(ok & (F.col("_syy") > 0), F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy")))
    return agg.select(
        F.col("n").cast("long"),
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
        r2.alias("r2"),
    )


def cadence_trend_loess(points: DataFrame, grid_size: int = 80, span: float = 0.75) -> DataFrame:
    """Local quadratic fit evaluated directly at ``grid_size`` evenly spaced x values.

    At each grid value g the nearest ``floor(span * n)`` points define the
    radius d (points with equal x are counted together first); points get tricube weights ``(1 - (|x - g| / d)^3)^3`` and
    ``y = a + b (x - g) + c (x - g)^2`` is fitted by weighted least squares;
    the fit at g is ``a``.  Each point is paired with the fixed grid by an
    explode (no join), the radius comes from a per-grid-value rank, and the
    3x3 normal equations are solved in columns.
    """
    stats = points.agg(F.count(F.lit(1)).alias("_n"), F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    step = F.when(F.col("_n") > 0, (F.col("_hi") - F.col("_lo")) / F.lit(grid_size - 1))
    alike = points.groupBy("x").agg(F.count(F.lit(1)).alias("c"), F.sum("y").alias("y"))
    paired = _with_total(alike, stats).select(
        "x", "c", "y", "_n", "_lo", step.alias("_step"),
        F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1))).alias("grid_index"),
    ).withColumn("g", F.col("_lo") + F.col("grid_index") * F.col("_step")).withColumn(
        "u", F.col("x") - F.col("g")).withColumn("dist", F.abs(F.col("u")))
    q = F.floor(F.col("_n") * F.lit(span))
    near = paired.withColumn(
        "_upto", F.sum("c").over(Window.partitionBy("grid_index").orderBy("dist").rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_in", F.col("_upto") - F.col("c") < q)
    radius = near.groupBy("grid_index").agg(
        F.max(F.when(F.col("_in"), F.col("dist"))).alias("d"),
        F.first("g").alias("g"),
    )
    weighted = near.join(radius.select("grid_index", "d"), "grid_index", "inner").withColumn(
        "w", F.when((F.col("d") > 0) & (F.col("dist") < F.col("d")),
                    F.pow(1 - F.pow(F.col("dist") / F.col("d"), 3), 3)).otherwise(F.lit(0.0)))
    u, y, w, c = F.col("u"), F.col("y"), F.col("w"), F.col("c")
    sums = weighted.groupBy("grid_index").agg(
        F.sum(c * w).alias("s0"), F.sum(c * w * u).alias("s1"), F.sum(c * w * u * u).alias("s2"),
        F.sum(c * w * u * u * u).alias("s3"), F.sum(c * w * u * u * u * u).alias("s4"),
        F.sum(w * y).alias("t0"), F.sum(w * u * y).alias("t1"), F.sum(w * u * u * y).alias("t2"),
        F.countDistinct(F.when(w > 0, F.col("x"))).alias("_dx"),
    )
    s0, s1, s2, s3, s4 = (F.col(c) for c in ("s0", "s1", "s2", "s3", "s4"))
    t0, t1, t2 = F.col("t0"), F.col("t1"), F.col("t2")
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    det_a = t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)
    fitted = F.when((F.col("_dx") >= 3) & (det != 0), det_a / det)
    return sums.join(radius, "grid_index", "inner").select(
        F.col("grid_index").cast("int"), F.col("g").alias("x"), fitted.alias("fitted"))


def reply_time_density(timeline: DataFrame, grid_size: int = 512) -> DataFrame:
    """Gaussian kernel density of reply posting times (per second) on an evenly spaced grid.

    Bandwidth ``0.9 * min(sd, IQR / 1.34) * n^-0.2`` with exact quartiles
    from a distributed rank.  Points are first collapsed to distinct times
    with a weight, and those to cells far narrower than the bandwidth.
    """
    replies = timeline.filter(F.col("reply_to_status_id").isNotNull()).groupBy("status_id").agg(
        F.max(F.struct("fetched_at", "created_at")).alias("_p"))
    times = replies.groupBy((F.unix_micros(F.col("_p.created_at")) / F.lit(1e6)).alias("x")).agg(
        F.count(F.lit(1)).alias("_c"))
    ranked = rank_within(times, [], [("x", "asc")], rank_col="_upto", rank_type="long", weight="_c")
    known = F.sum(F.when(F.col("x").isNotNull(), F.col("_c")))
    mean = ranked.agg((F.sum(F.col("x") * F.col("_c")) / known).alias("_mean"))
    squares = F.sum(F.col("_c") * F.pow(F.col("x") - F.col("_mean"), 2))
    moments = _with_total(ranked, mean).agg(
        F.coalesce(F.sum("_c"), F.lit(0)).alias("_n"),
        F.when(known > 1, F.sqrt(squares / (known - 1))).alias("_s"),
        F.min("x").alias("_lo"), F.max("x").alias("_hi"), F.min("x").alias("_x1"))

    def quantile_parts(p: float) -> list[Column]:
        pos = F.lit(1.0) + F.lit(p) * (F.col("_n") - 1)
        return [F.floor(pos).alias(f"_q{int(p * 100)}_lo"), (pos - F.floor(pos)).alias(f"_q{int(p * 100)}_f")]

    pos = _with_total(ranked, moments.select("_n", *quantile_parts(0.25), *quantile_parts(0.75)))

    def quantile(p: int) -> Column:
        lo, frac = F.col(f"_q{p}_lo"), F.col(f"_q{p}_f")
        at_lo = F.min(F.when(F.col("_upto") >= lo, F.col("x")))
        at_hi = F.min(F.when(F.col("_upto") >= lo + 1, F.col("x")))
        return at_lo + F.first(frac) * (F.coalesce(at_hi, at_lo) - at_lo)

    quart = pos.agg((quantile(75) - quantile(25)).alias("_iqr"))
    bw_src = moments.withColumn("_one", F.lit(1)).join(quart.withColumn("_one", F.lit(1)), "_one", "left")
    lo_bw = F.least(F.col("_s"), F.col("_iqr") / F.lit(1.34))
    base = (F.when(F.coalesce(lo_bw, F.lit(0.0)) > 0, lo_bw)
            .when(F.coalesce(F.col("_s"), F.lit(0.0)) > 0, F.col("_s"))
            .when(F.abs(F.col("_x1")) > 0, F.abs(F.col("_x1")))
            .otherwise(F.lit(1.0)))
    params = bw_src.select("_n", "_lo", "_hi",
                           (F.lit(0.9) * base * F.pow(F.col("_n").cast("double"), F.lit(-0.2))).alias("_h"))
    step = F.when(F.col("_hi") > F.col("_lo"), (F.col("_hi") - F.col("_lo")) / F.lit(grid_size - 1)).otherwise(F.lit(0.0))
    params = params.filter(F.col("_n") > 0).withColumn("_step", step)
    index = F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1))).alias("grid_index")
    sums = _kernel_sums(_with_total(ranked.select("x", "_c"), params).filter(F.col("x").isNotNull()), grid_size)
    return params.select("*", index).join(sums, "grid_index", "left").select(
        F.col("grid_index").cast("int"),
        (F.col("_lo") + F.col("grid_index") * F.col("_step")).alias("x"),
        (F.coalesce("_sum", F.lit(0.0)) / (F.col("_n") * F.col("_h") * F.lit((2 * pi) ** 0.5))).alias("density"))


_CELLS_A_BANDWIDTH, _REACH, _TERMS = 8, 39.0, 24


def _kernel_sums(points: DataFrame, grid_size: int) -> DataFrame:
    """Per grid point, the sum of ``exp(-z * z / 2)`` over all points, by a fast Gauss transform.

    Times are gathered into cells of an eighth of the bandwidth. A cell keeps the terms of a power
    series around its middle, which stand for all its points wherever the kernel is evaluated. Beyond
    39 bandwidths the kernel is zero in double precision. So the number of pairs of cells and grid
    points is bounded, however many points there are, and the result equals the plain sum to about 1e-12.
    """
    h = F.col("_h")
    placed = points.withColumn("cell", F.round((F.col("x") - F.col("_lo")) * F.lit(_CELLS_A_BANDWIDTH) / h)).withColumn(
        "u", (F.col("x") - F.col("_lo")) / h - F.col("cell") / F.lit(_CELLS_A_BANDWIDTH))
    weight = F.col("_c") * F.exp(F.lit(-0.5) * F.col("u") * F.col("u"))
    terms = [F.sum(weight * F.pow("u", F.lit(k)) / F.lit(float(factorial(k)))).alias(f"m{k}") for k in range(_TERMS)]
    cells = placed.groupBy("cell", "_h", "_step").agg(*terms).withColumn("_at", F.col("cell") / F.lit(_CELLS_A_BANDWIDTH) * h)
    flat, reach, last = F.col("_step") <= 0, h * F.lit(_REACH), F.lit(grid_size - 1)
    cells = cells.withColumn("_from", F.when(flat, 0).otherwise(F.greatest(F.ceil((F.col("_at") - reach) / F.col("_step")), F.lit(0)))).withColumn(
        "_to", F.when(flat, last).otherwise(F.least(F.floor((F.col("_at") + reach) / F.col("_step")), last)))
    near = cells.filter(F.col("_from") <= F.col("_to")).withColumn("grid_index", F.explode(F.sequence("_from", "_to"))).withColumn(
        "t", (F.col("grid_index") * F.col("_step") - F.col("_at")) / h)
    series = F.col(f"m{_TERMS - 1}")
    for k in reversed(range(_TERMS - 1)):
        series = series * F.col("t") + F.col(f"m{k}")
    return near.groupBy("grid_index").agg(F.sum(F.exp(F.lit(-0.5) * F.col("t") * F.col("t")) * series).alias("_sum"))


def account_ratio_trend(log: DataFrame) -> DataFrame:
    """Per account and UTC week (Monday start) of posting: logged posts, posts with an
    infinite ratio, and the mean and maximum of the finite ratios.

    Each post counts once, by its latest observation (latest run stamp, then
    most replies), so repeated scoring of a post does not weigh it twice.
    One partial aggregate per key.
    """
    latest = best_row(log.filter(F.col("ratio").isNotNull()), ["status_id"],
                      [("timestamp_scrape", "desc"), ("reply_count", "desc")], ["user", "created_at", "ratio"])
    week = F.date_trunc("week", utc_wall_clock(F.col("created_at")))
    finite = F.when(F.col("ratio") != float("inf"), F.col("ratio"))
    return latest.groupBy("user", week.alias("week")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("ratio") == float("inf")).alias("n_infinite"),
        F.avg(finite).alias("mean_ratio"),
        F.max(finite).alias("max_ratio"),
    )


def column_share(log: DataFrame, columns: Sequence[str] = ("favorite_count", "retweet_count", "reply_count")) -> DataFrame:
    """Each row's counts as shares of the account's totals (nulls ignored; zero total gives null)."""
    totals = log.groupBy("user").agg(*[F.sum(c).alias(f"_sum_{c}") for c in columns])
    joined = log.join(totals, "user", "left")
    return joined.select(
        "user", "status_id", "timestamp_scrape",
        *[F.when(F.col(f"_sum_{c}") != 0, F.col(c) / F.col(f"_sum_{c}")).alias(c) for c in columns],
    )


RANK_ORDER = [("ratio", "desc"), ("created_at", "desc"), (status_num, "desc"),
              ("timestamp_scrape", "desc"), ("reply_count", "desc")]


def rank_within_account(log: DataFrame) -> DataFrame:
    """Each row's position within its account by ratio (nulls last), newest first on ties."""
    ranked = rank_within(log.select("user", "status_id", "created_at", "timestamp_scrape", "reply_count", "ratio"),
                         ["user"], RANK_ORDER)
    return ranked.select("user", "status_id", "created_at", "timestamp_scrape", "reply_count", "ratio", "rank")


def top_post(log: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` highest-ratio distinct rows overall.

    For one row this is a single global aggregate, partial on every
    mapper; for more, distinct rows are taken per-partition top-k and
    merged once.
    """
    rows = log.filter(F.col("ratio").isNotNull())
    if k == 1:
        best = best_row(rows.withColumn("_all", F.lit(1)), ["_all"], RANK_ORDER, LOG_COLS)
        return best.select(F.lit(1).alias("rank"), *LOG_COLS)
    sort_cols = [F.col("ratio").desc(), F.col("created_at").desc(), id_num("status_id").desc(),
                 F.col("timestamp_scrape").desc(), F.col("reply_count").desc()]
    best = rows.dropDuplicates().orderBy(*sort_cols, *[F.col(c).desc() for c in LOG_COLS]).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*sort_cols)).cast("int"))
    return ranked.select("rank", *LOG_COLS)


HEAD_ORDER = [("created_at", "asc"), (status_num, "asc"), ("timestamp_scrape", "asc"), ("reply_count", "asc")]
# Remaining columns break the last ties, so positions are well defined for distinct rows.
HEAD_TIES = ["ratio", "favorite_count", "retweet_count", "user_id", "text", "considered", "posted",
             "status_id_post", "text_post", "timestamp_post"]


def head_foot(log: DataFrame, n: int = 3) -> DataFrame:
    """Each account's first and last ``n`` distinct rows in post order, with their position."""
    rows = log.dropDuplicates()
    order = HEAD_ORDER + [(c, "asc") for c in HEAD_TIES]
    reverse = [(k, "desc_nulls_first") for k, _ in order]
    head = top_k(rows, ["user"], order, n, position="position")
    foot = top_k(rows, ["user"], reverse, n, position="_from_end")
    sizes = rows.groupBy("user").agg(F.count(F.lit(1)).alias("_size"))
    foot = foot.join(sizes, "user", "inner").withColumn(
        "position", (F.col("_size") - F.col("_from_end") + 1).cast("int")).drop("_size", "_from_end")
    cols = ["user", "status_id", "created_at", "timestamp_scrape", "reply_count", "ratio", "position"]
    return head.select(*LOG_COLS, "position").unionByName(foot.select(*LOG_COLS, "position")).distinct().select(*cols)


def head_foot_all(log: DataFrame, n: int = 5) -> DataFrame:
    """The first and last ``n`` distinct rows of the whole log in post order, with their position.

    Each end is a global top-n (per-partition top-n merged once), so no
    single task sorts the log.
    """
    rows = log.dropDuplicates()
    order = HEAD_ORDER + [(c, "asc") for c in HEAD_TIES]
    asc = [F.col(k) if isinstance(k, str) else k() for k, _ in order]
    head = rows.orderBy(*[c.asc_nulls_last() for c in asc]).limit(n)
    foot = rows.orderBy(*[c.desc_nulls_first() for c in asc]).limit(n)
    size = rows.agg(F.count(F.lit(1)).alias("_size"))
    head = head.withColumn("position", F.row_number().over(
        Window.orderBy(*[c.asc_nulls_last() for c in asc])).cast("int"))
    foot = _with_total(foot.withColumn("_from_end", F.row_number().over(
        Window.orderBy(*[c.desc_nulls_first() for c in asc]))), size).withColumn(
        "position", (F.col("_size") - F.col("_from_end") + 1).cast("int")).drop("_size", "_from_end")
    cols = ["user", "status_id", "created_at", "timestamp_scrape", "reply_count", "ratio", "position"]
    return head.select(*LOG_COLS, "position").unionByName(foot.select(*LOG_COLS, "position")).distinct().select(*cols)


def head_foot_by_column(df: DataFrame, column: str, n: int = 5) -> DataFrame:
    """Rows whose ``column`` is at most ``n`` or above its maximum minus ``n``."""
    top = df.agg(F.max(column).alias("_max"))
    return _with_total(df, top).filter(
        (F.col(column) <= n) | (F.col(column) > F.col("_max") - n)).drop("_max")
