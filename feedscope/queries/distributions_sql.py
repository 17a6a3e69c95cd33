"""DuckDB reference SQL for the queries in `distributions` that have exact results."""

from feedscope.queries.shared_sql import UNITS_CTE, normal_tail_sql


def _histogram_sql(table: str, column: str) -> str:
    return f"""
WITH {UNITS_CTE}, points AS (
    SELECT experiment_id, exp_group, {column} AS x FROM {table} WHERE x IS NOT NULL
), edges AS (
    SELECT experiment_id, min(x) AS lo, max(x) AS hi, count(*) AS n,
           quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
           if(iqr > 0, (hi - lo) * n ^ (1 / 3) / (2 * iqr), 0) AS by_spread,
           if(hi = lo, 1, ceil(greatest(log2(n) + 1, by_spread)))::BIGINT AS bins
    FROM points GROUP BY experiment_id
), binned AS (
    SELECT *, if(hi = lo, 0, least(bins - 1, floor(bins * (x - lo) / (hi - lo))))::BIGINT AS bin
    FROM points JOIN edges USING (experiment_id)
)
SELECT experiment_id, exp_group, bin, bins, lo + bin * (hi - lo) / bins AS bin_low,
       count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY experiment_id, exp_group) AS probability
FROM binned GROUP BY experiment_id, exp_group, bin, bins, lo, hi"""


CTR_HISTOGRAM = _histogram_sql("units", "ctr")
LINEARIZED_LIKES_HISTOGRAM = _histogram_sql("linearized", "linearized_likes")

CTR_DENSITY = f"""
WITH {UNITS_CTE}, arms AS (
    SELECT experiment_id, exp_group, min(ctr) AS lo, max(ctr) AS hi,
           stddev_samp(ctr) * count(ctr) ^ (-1 / 5) AS bandwidth
    FROM units GROUP BY 1, 2 HAVING lo < hi
), grid AS (
    SELECT *, lo + point * (hi - lo) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point FROM arms)
), heights AS (
    SELECT experiment_id, exp_group, point, x, bandwidth,
           avg(exp(-0.5 * ((x - ctr) / bandwidth) ^ 2)) / bandwidth / sqrt(2 * pi()) AS density
    FROM grid JOIN units USING (experiment_id, exp_group) GROUP BY 1, 2, 3, 4, 5
)
SELECT * REPLACE (if(density < 1e-300, 0, density) AS density) FROM heights"""


def _normal_quantile_sql(points_table: str) -> str:
    """Build SQL for the absolute normal quantile `z`, using Newton's method on the log tail probability."""
    sql = f"""SELECT *, 2 * least(uniform_quantile, 1 - uniform_quantile) AS tails,
    sqrt(-2 * ln(tails)) AS z FROM {points_table}"""
    for _ in range(5):
        sql = f"""
        SELECT * EXCLUDE (p) REPLACE (z + ln(p / tails) * p * exp(z * z / 2) * sqrt(pi() / 2) AS z)
        FROM (SELECT *, {normal_tail_sql("z")} AS p FROM ({sql}))"""
    return sql


CTR_QQ_POINTS = f"""
WITH {UNITS_CTE}, ranked AS (
    SELECT experiment_id, exp_group, ctr, row_number() OVER (arm ORDER BY ctr) AS i,
           count(*) OVER arm AS n
    FROM units WHERE views > 0 WINDOW arm AS (PARTITION BY experiment_id, exp_group)
), placed AS (
    SELECT *, CASE i WHEN n THEN 0.5 ^ (1 / n) WHEN 1 THEN 1 - 0.5 ^ (1 / n)
                     ELSE (i - 0.3175::DOUBLE) / (n + 0.365::DOUBLE) END AS uniform_quantile
    FROM ranked
)
SELECT experiment_id, exp_group, i, ctr, uniform_quantile,
       sign(2 * i - n - 1) * abs(z) AS normal_quantile
FROM ({_normal_quantile_sql("placed")})"""

CTR_QQ_FIT = f"""
SELECT experiment_id, exp_group, distribution, count(*) AS n, regr_slope(ctr, q) AS slope,
       regr_intercept(ctr, q) AS intercept, corr(ctr, q) AS r
FROM ({CTR_QQ_POINTS})
UNPIVOT (q FOR distribution IN (normal_quantile AS 'normal', uniform_quantile AS 'uniform'))
GROUP BY 1, 2, 3 HAVING count(DISTINCT ctr) > 1"""
