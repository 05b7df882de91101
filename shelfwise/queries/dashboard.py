"""Reports for individual dashboard tables and full dashboard refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import activity, statistics
from shelfwise.plans.dashboard import diagnose_prices, refresh_dashboard
from shelfwise.queries.views import VIEWS_SQL, ShopViews
from shelfwise.sources.scratch import materialize
from shelfwise.sources.warehouse import Warehouse

_FIGURES_SQL = f"""{VIEWS_SQL}, metrics(metric) AS (
    VALUES ('avg_rating'), ('price'), ('total_reviews')
), figures AS (
    SELECT product_id, metric,
           CASE metric WHEN 'avg_rating' THEN avg_rating WHEN 'price' THEN price ELSE total_reviews END AS v
    FROM product_stats, metrics
), quartiles AS (
    SELECT metric, count(v) AS n, min(v) AS smallest, max(v) AS largest, stddev_samp(v) AS deviation,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM metrics LEFT JOIN figures USING (metric) GROUP BY metric
), boxes AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM quartiles
)"""


def _get_product_months(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopViews(spark, data_dir)
    return activity.aggregate_product_months(shop.reviews, shop.catalog)


def _materialize_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(ShopViews(spark, data_dir).product_stats)


def interaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of interactions."""
    return activity.interaction_count(_get_product_months(spark, data_dir))


INTERACTION_COUNT_SQL = (
    f"{VIEWS_SQL} SELECT count(*) AS n_interactions FROM interactions"
)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's interaction count and share of the total."""
    return activity.category_share(_get_product_months(spark, data_dir))


CATEGORY_SHARE_SQL = f"""{VIEWS_SQL}
SELECT category, count(*) AS n_interactions, count(*) / sum(count(*)) OVER () AS share
FROM interactions GROUP BY category"""


def monthly_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar month's interaction count and share of the total, ordered by month."""
    return activity.monthly_interactions(_get_product_months(spark, data_dir)).orderBy(
        "month"
    )


MONTHLY_INTERACTIONS_SQL = f"""{VIEWS_SQL}
SELECT strftime(interaction_date, '%Y-%m') AS month, count(*) AS n_interactions,
       count(*) / sum(count(*)) OVER () AS share
FROM interactions GROUP BY 1"""


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard tables and return the union of the total, category shares and monthly trend."""
    shop = ShopViews(spark, data_dir)
    return refresh_dashboard(
        shop.reviews, shop.catalog, Warehouse.scratch(spark, "dashboard")
    )


DASHBOARD_TABLES_SQL = f"""
SELECT 'total' AS panel, 'all' AS label, n_interactions, n_interactions / nullif(n_interactions, 0) AS share
FROM ({INTERACTION_COUNT_SQL})
UNION ALL SELECT 'category', * FROM ({CATEGORY_SHARE_SQL})
UNION ALL SELECT 'month', * FROM ({MONTHLY_INTERACTIONS_SQL})"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between products' mean rating, price and review count."""
    return statistics.correlation_matrix(ShopViews(spark, data_dir).product_stats)


CORRELATION_MATRIX_SQL = f"""{_FIGURES_SQL}, pairs AS (
    SELECT x.metric AS x_name, y.metric AS y_name, count(*) AS n_products,
           CASE WHEN min(x.v) < max(x.v) AND min(y.v) < max(y.v) THEN corr(x.v, y.v) END AS correlation
    FROM figures x JOIN figures y USING (product_id) WHERE x.v IS NOT NULL AND y.v IS NOT NULL GROUP BY ALL
)
SELECT x.metric AS x_name, y.metric AS y_name, coalesce(n_products, 0) AS n_products, correlation
FROM metrics x JOIN metrics y ON true LEFT JOIN pairs ON x_name = x.metric AND y_name = y.metric"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products in 15 equal-width bins of mean rating."""
    return statistics.histogram(
        _materialize_product_stats(spark, data_dir), "avg_rating"
    )


RATING_HISTOGRAM_SQL = f"""{_FIGURES_SQL}, bins AS (
    SELECT step::INTEGER + 1 AS bin_no, smallest + (largest - smallest) * step / 15 AS lower_edge,
           smallest + (largest - smallest) * (step + 1) / 15 AS upper_edge
    FROM boxes, range(15) steps(step) WHERE metric = 'avg_rating' AND n > 0
)
SELECT bin_no, lower_edge, upper_edge,
       count(*) FILTER (avg_rating >= lower_edge - 1e-9 AND (avg_rating < upper_edge - 1e-9 OR bin_no = 15))
           AS n_products
FROM bins, product_stats GROUP BY ALL"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for price and mean rating."""
    stats = _materialize_product_stats(spark, data_dir)
    return statistics.box_stats(
        stats, statistics.distributions(stats, ["price", "avg_rating"])
    )


BOX_STATS_SQL = f"""{_FIGURES_SQL}
SELECT metric, n AS n_products, q1, median, q3,
       min(v) FILTER (v BETWEEN low - 1e-9 AND high + 1e-9) AS lower_whisker,
       max(v) FILTER (v BETWEEN low - 1e-9 AND high + 1e-9) AS upper_whisker,
       count(v) FILTER (v NOT BETWEEN low - 1e-9 AND high + 1e-9) AS n_outliers
FROM boxes LEFT JOIN figures USING (metric) WHERE metric != 'total_reviews' GROUP BY ALL"""


def box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of mean rating, price and review count in a single pass."""
    return statistics.box_stats_approx(ShopViews(spark, data_dir).product_stats)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviewed products whose price falls outside the 1.5 * IQR fences."""
    stats = _materialize_product_stats(spark, data_dir)
    return statistics.outliers(stats, *statistics.distributions(stats, ["price"]))


PRICE_OUTLIERS_SQL = f"""{_FIGURES_SQL}
SELECT product_id, v AS price, if(v < low, 'low', 'high') AS side, if(v < low, low, high) AS fence
FROM figures JOIN boxes USING (metric) WHERE metric = 'price' AND v NOT BETWEEN low - 1e-9 AND high + 1e-9"""


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of reviewed products' prices at 100 points."""
    stats = _materialize_product_stats(spark, data_dir)
    return statistics.density(stats, *statistics.distributions(stats, ["price"]))


PRICE_DENSITY_SQL = f"""{_FIGURES_SQL}, grid AS (
    SELECT step::INTEGER + 1 AS point_no, smallest + (largest - smallest) * step / 99 AS point,
           0.9 * least(deviation, (q3 - q1) / 1.34) * pow(n, -0.2) AS bandwidth
    FROM boxes, range(100) steps(step) WHERE metric = 'price' AND n > 1
), curve AS (
    SELECT point_no, point, bandwidth,
           avg(exp(-pow((point - price) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS height
    FROM grid, product_stats WHERE bandwidth > 0 GROUP BY point_no, point, bandwidth
)
SELECT point_no, point AS price, if(height < 1e-12, 0, height) AS density, bandwidth FROM curve"""


def random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 1,000 reviewed products for the scatter plots."""
    return statistics.random_sample(ShopViews(spark, data_dir).product_stats)


def scatter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one point per product for each panel of the scatter matrix."""
    return statistics.scatter_pairs(ShopViews(spark, data_dir).product_stats)


SCATTER_PAIRS_SQL = f"""{_FIGURES_SQL}
SELECT product_id, x.metric AS x_name, y.metric AS y_name, x.v AS x, y.v AS y
FROM figures x JOIN figures y USING (product_id)"""


def systematic_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 1,000 prices of reviewed products at evenly spaced ranks, from minimum to maximum."""
    return statistics.systematic_sample(
        ShopViews(spark, data_dir).product_stats, "price", even=True
    )


SYSTEMATIC_SAMPLE_SQL = f"""{VIEWS_SQL}, placed AS (
    SELECT price, row_number() OVER (ORDER BY price) - 1 AS place FROM product_stats WHERE price IS NOT NULL
), picks AS (
    SELECT place + 1 AS sample_no, place * greatest(count(*) OVER () - 1, 999) // 999 AS place FROM placed
    QUALIFY sample_no <= 1000
)
SELECT sample_no::INTEGER AS sample_no, price FROM picks JOIN placed USING (place)"""


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Q-Q plot points comparing the sampled prices with normal quantiles."""
    return statistics.qq_points(
        statistics.normality_points(systematic_sample(spark, data_dir))
    )


def pp_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return P-P plot points comparing the sampled prices' empirical CDF with the normal CDF."""
    return statistics.pp_points(
        statistics.normality_points(systematic_sample(spark, data_dir))
    )


def price_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price normality diagnostic tables and return the Q-Q and P-P points."""
    return diagnose_prices(
        _materialize_product_stats(spark, data_dir),
        Warehouse.scratch(spark, "price_diagnostics"),
    )
