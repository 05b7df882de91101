"""Market basket analysis reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import join_with_commas
from shelfwise.operators import baskets
from shelfwise.plans.train import train_basket_rules
from shelfwise.queries.content import SAME_CATEGORY_RECS_SQL
from shelfwise.queries.views import VIEWS_SQL, ShopViews
from shelfwise.sources.scratch import materialize
from shelfwise.sources.warehouse import Warehouse


def _rule_mining_sql(key: str, min_support: float = baskets.MIN_SUPPORT) -> str:
    return f"""{VIEWS_SQL}, held AS (
    SELECT DISTINCT {key} AS basket, product_id FROM interactions WHERE {key} IS NOT NULL
), total AS (
    SELECT count(DISTINCT basket) AS n, greatest(5, ceil({min_support} * count(DISTINCT basket))) AS needed FROM held
), frequent AS (
    WITH RECURSIVE grown(items, holders) AS (
        SELECT [product_id], list(basket) FROM held GROUP BY product_id HAVING count(*) >= (SELECT needed FROM total)
        UNION ALL
        SELECT list_append(items, product_id), list(basket)
        FROM (SELECT items, unnest(holders) AS basket FROM grown) JOIN held USING (basket)
        WHERE product_id > items[-1] GROUP BY items, product_id HAVING count(*) >= (SELECT needed FROM total)
    )
    SELECT items, len(holders) AS n FROM grown
), rules AS (
    SELECT lhs.items AS antecedent, consequent, whole.n AS n_baskets, whole.n / total.n AS support,
           whole.n / lhs.n AS confidence, whole.n / lhs.n / (rhs.n / total.n) AS lift
    FROM (SELECT *, unnest(items) AS consequent FROM frequent) whole
    JOIN frequent lhs ON lhs.items = list_filter(whole.items, lambda item: item != consequent)
    JOIN frequent rhs ON rhs.items = [consequent], total
    WHERE whole.n / lhs.n >= 0.01
), shown AS (
    SELECT * FROM rules WHERE confidence > 0.05 AND confidence < 0.99
)"""


_RULES_AS_TEXT_SQL = (
    "SELECT * REPLACE (array_to_string(antecedent, ',') AS antecedent) FROM rules"
)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all itemsets that meet the minimum support across user histories."""
    mined = baskets.frequent_itemsets(
        baskets.basket_items(ShopViews(spark, data_dir).user_interactions)
    )
    return mined.sets.select(
        join_with_commas("items").alias("itemset"),
        F.size("items").alias("n_products"),
        "n_baskets",
    )


FREQUENT_ITEMSETS_SQL = f"""{_rule_mining_sql("user_id")}
SELECT array_to_string(items, ',') AS itemset, len(items)::INTEGER AS n_products, n AS n_baskets FROM frequent"""


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from full user histories, publish them and log the run."""
    rules = train_basket_rules(
        ShopViews(spark, data_dir).user_interactions, Warehouse.scratch(spark, "rules")
    )
    return rules.withColumn("antecedent", join_with_commas("antecedent"))


ASSOCIATION_RULES_SQL = f"{_rule_mining_sql('user_id')} {_RULES_AS_TEXT_SQL}"


def order_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules, treating each order as a basket."""
    rules = baskets.mine_rules(ShopViews(spark, data_dir).known_reviews, key="order_id")
    return rules.withColumn("antecedent", join_with_commas("antecedent"))


ORDER_BASKET_RULES_SQL = f"{_rule_mining_sql('order_id')} {_RULES_AS_TEXT_SQL}"


def average_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of association rules and their mean lift."""
    return baskets.average_lift(
        baskets.mine_rules(ShopViews(spark, data_dir).user_interactions)
    )


AVERAGE_LIFT_SQL = f"""{_rule_mining_sql("user_id")}
SELECT count(*) AS n_rules, coalesce(avg(lift), 1) AS average_lift FROM rules"""


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rules by confidence, excluding low-confidence and near-certain rules."""
    shop = ShopViews(spark, data_dir)
    return baskets.bought_together(
        baskets.mine_rules(shop.user_interactions), shop.catalog
    )


BOUGHT_TOGETHER_SQL = f"""{_rule_mining_sql("user_id")}
SELECT row_number() OVER (ORDER BY confidence DESC, shown.antecedent, consequent)::INTEGER AS rank,
       array_to_string(antecedent, ',') AS antecedent, consequent, product_name,
       floor(confidence * 10000 + 0.500000001) / 100 AS confidence_pct
FROM shown JOIN catalog ON product_id = consequent QUALIFY rank <= 5"""


def bought_together_fallback(
    spark: SparkSession, data_dir: str, min_support: float = 0.5
) -> DataFrame:
    """Recommend from the category of each user's highest-rated product if no rule meets ``min_support``."""
    shop = ShopViews(spark, data_dir)
    rules = baskets.mine_rules(shop.user_interactions, min_support=min_support)
    return baskets.bought_together_fallback(rules, shop.anchors, shop.catalog)


BOUGHT_TOGETHER_FALLBACK_SQL = f"""{_rule_mining_sql("user_id", 0.5)}
SELECT user_id, rank, anchor_id, product_id, product_name, NULL::DOUBLE AS confidence_pct
FROM ({SAME_CATEGORY_RECS_SQL}) WHERE NOT EXISTS (SELECT * FROM rules)"""


def user_rule_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply association rules to each user's history to recommend up to five products not already in it."""
    items = materialize(
        baskets.basket_items(ShopViews(spark, data_dir).user_interactions)
    )
    return baskets.user_rule_recs(
        baskets.association_rules(baskets.frequent_itemsets(items)), items
    )


USER_RULE_RECS_SQL = f"""{_rule_mining_sql("user_id")}, suggested AS (
    SELECT basket AS user_id, consequent AS product_id, max(confidence) AS confidence, count(*) AS n_rules
    FROM (SELECT basket, list(product_id) AS items FROM held GROUP BY basket)
    JOIN held USING (basket) JOIN shown ON antecedent[1] = held.product_id
    WHERE list_has_all(items, antecedent) AND NOT list_contains(items, consequent) GROUP BY basket, consequent
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY confidence DESC, product_id)::INTEGER AS rank,
       product_id, confidence, n_rules
FROM suggested QUALIFY rank <= 5"""
