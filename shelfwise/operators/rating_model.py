"""Rating model based on non-negative matrix factorisation with Spark ML's alternating least squares (ALS)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import product

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.draws import SEED, hash_bucket
from shelfwise.functions.numeric import dot_product
from shelfwise.operators.interactions import train_test_split
from shelfwise.operators.joins import join_dimension
from shelfwise.operators.partitioning import choose_partition_count
from shelfwise.session import run_concurrently
from shelfwise.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_unused_resources,
    create_small_df,
)
from shelfwise.sources.warehouse import Table

_SLOT_BUCKETS = 4099
# Up to this many ratings, the id-to-index lookup tables are small enough to broadcast.
_FEW_RATINGS = 500_000
_HASHED_SLOTS = 2**31 - 1
_MOST_BROADCAST_SLOTS = 1_000_000
# Training load is measured as rating count * rank. Ranks below this value save no further memory.
_LEAST_RANK = 10
# Every iteration shuffles an id's factors to each block that contains one of its ratings, so blocks
# are as large as a task with about 1 GB of heap can handle.
_LOAD_PER_BLOCK = 160_000_000
# ALS only releases shuffle files at a checkpoint. This load produces about 1 GB of shuffle files.
_LOAD_PER_CHECKPOINT = 400_000_000
_LONGEST_CHECKPOINT_INTERVAL = 10
# Cap the block count because every ALS task keeps a buffer for each pair of blocks.
_MOST_BLOCKS = 2048


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for the ALS rating model."""

    factor_rank: int = 10
    reg_param: float = 0.15
    max_iter: int = 10


# Default hyperparameter grid over rank, regularisation and iteration count.
SEARCH_GRID = tuple(
    AlsSettings(*values)
    for values in product((10, 20, 50), (0.05, 0.1, 0.15), (10, 15))
)


@dataclass(frozen=True)
class RatingModel:
    """Latent factors keyed by the original ids: ``(user_id | product_id, n_ratings, factors)``."""

    users: DataFrame
    products: DataFrame
    settings: AlsSettings

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, dropping pairs whose user or product was not seen in training."""
        users = self.users.select("user_id", F.col("factors").alias("_user"))
        products = self.products.select(
            "product_id", F.col("factors").alias("_product")
        )
        # The factors joined first get shuffled with the pairs. Popular products repeat most, so they compress best.
        joined = join_dimension(
            join_dimension(pairs, products, "product_id"), users, "user_id"
        )
        joined = joined.withColumns(
            {column: _as_doubles(column) for column in ("_user", "_product")}
        )
        prediction = dot_product("_user", "_product", self.settings.factor_rank)
        return joined.select(*pairs.columns, prediction.alias("prediction"))

    def save(self, table: Table, **metadata: object) -> RatingModel:
        """Save user and product factors in a single write, so readers never mix factors from different fits."""
        users = self.users.withColumn("side", F.lit("user"))
        products = self.products.withColumn("side", F.lit("product"))
        factors = users.unionByName(products, allowMissingColumns=True).withColumn(
            "factors", _as_doubles("factors")
        )
        table.replace(
            factors, properties={"settings": asdict(self.settings), **metadata}
        )
        return RatingModel.load(table)

    @classmethod
    def load(cls, table: Table) -> RatingModel:
        """Load the latest model saved to ``table``."""
        factors = table.read()
        users, products = (
            factors.filter(F.col("side") == side).select(
                f"{side}_id", "n_ratings", "factors"
            )
            for side in ("user", "product")
        )
        return cls(users, products, AlsSettings(**table.properties()["settings"]))


@dataclass(frozen=True)
class TuningResult:
    """Grid search result: the refitted best model, its test RMSE and each candidate's validation RMSE."""

    model: RatingModel
    test_rmse: float | None
    validation_rmse: dict[AlsSettings, float | None]

    def report(self) -> DataFrame:
        """Return one row per hyperparameter combination, with the best one flagged."""
        rows = []
        for settings, rmse in self.validation_rmse.items():
            is_best = settings == self.model.settings
            rows.append(
                (
                    *asdict(settings).values(),
                    rmse,
                    is_best,
                    self.test_rmse if is_best else None,
                )
            )
        settings_schema = "factor_rank int, reg_param double, max_iter int"
        metrics_schema = "validation_rmse double, is_best boolean, test_rmse double"
        return create_small_df(
            self.model.users.sparkSession, rows, f"{settings_schema}, {metrics_schema}"
        )


def fit_rating_model(
    ratings: DataFrame,
    settings: AlsSettings = AlsSettings(),
    seed: int = SEED,
    single_use: bool = False,
) -> RatingModel:
    """Fit an ALS model on ``(user_id, product_id, rating)`` rows. Repeated pairs are not deduplicated.

    Set ``single_use`` to skip materialising the factors, e.g. for a single ``predict`` or ``save`` call.
    They are then read directly from ALS as 32-bit floats, which gives the same results.
    """
    return _IndexedRatings(ratings.select("user_id", "product_id", "rating")).model(
        settings, seed, single_use
    )


def tune_rating_model(
    ratings: DataFrame,
    grid: Sequence[AlsSettings] = SEARCH_GRID,
    seed: int = SEED,
    parallelism: int = 8,
) -> TuningResult:
    """Run a grid search, refit the best candidate and evaluate it on a held-out test set.

    The test set is 20% of the ratings. The rest is indexed once and split 80/20 into training and
    validation sets shared by all candidates. Validation is skipped if there is only one candidate.
    """
    splits = train_test_split(
        ratings.select("user_id", "product_id", "rating"), seed=seed
    )
    train_df = train_test_split(
        splits.filter("split = 'train'"), seed=seed, purpose="validation"
    )
    indexed = _IndexedRatings(train_df)
    validation_rmse = (
        indexed.validation_errors(grid, seed, parallelism)
        if len(grid) > 1
        else dict.fromkeys(grid)
    )
    best = min(
        grid,
        key=lambda settings: (
            math.inf if validation_rmse[settings] is None else validation_rmse[settings]
        ),
    )
    model = indexed.model(best, seed)
    return TuningResult(
        model,
        compute_rmse(model.predict(splits.filter("split = 'test'"))),
        validation_rmse,
    )


def als_predictions(
    ratings: DataFrame, settings: AlsSettings = AlsSettings(), seed: int = SEED
) -> DataFrame:
    """Fit on the training split and return the held-out ratings with their ``prediction``."""
    splits = train_test_split(ratings, seed=seed)
    model = fit_rating_model(
        splits.filter("split = 'train'"), settings, seed, single_use=True
    )
    return model.predict(splits.filter("split = 'test'").drop("split"))


def product_mean_predictions(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Predict each product's mean training rating as a baseline for model evaluation.

    To be comparable with a model, ``prediction`` is null for users and products without training rows.
    """
    means = train_df.groupBy("product_id").agg(F.avg("rating").alias("_mean"))
    known_users = (
        train_df.select("user_id").distinct().withColumn("_known", F.lit(True))
    )
    # Join on product_id last, so the first join in a model's ``predict`` can reuse the partitioning.
    joined = join_dimension(
        join_dimension(test_df, known_users, "user_id", "left"),
        means,
        "product_id",
        "left",
    )
    return joined.select(
        *test_df.columns, F.when(F.col("_known"), F.col("_mean")).alias("prediction")
    )


def rms_error(prediction_col: str) -> Column:
    """Return an aggregate expression for the RMSE between ``rating`` and ``prediction_col``."""
    error = F.col("rating") - F.col(prediction_col)
    return F.sqrt(F.avg(error * error))


def rating_rmse(predictions: DataFrame) -> DataFrame:
    """Return a single row with the counts of ratings with and without a prediction, and the RMSE."""
    return predictions.agg(
        F.count("prediction").alias("n_scored"),
        F.count_if(F.isnull("prediction")).alias("n_dropped"),
        rms_error("prediction").alias("rmse"),
    )


def compute_rmse(predictions: DataFrame) -> float | None:
    """Return the RMSE as a float, or None if there are no predictions."""
    return rating_rmse(predictions).first()["rmse"]


def _ratings_per_block(settings: AlsSettings) -> int:
    return _LOAD_PER_BLOCK // max(settings.factor_rank, _LEAST_RANK)


def _as_doubles(factors_col: str) -> Column:
    return F.col(factors_col).cast("array<double>")


def _sequential_index(position: Column) -> Column:
    """Map a 1-based position within ``bucket`` to a unique index. Numbering per bucket avoids a global sort."""
    index = ((position.cast("bigint") - 1) * _SLOT_BUCKETS + F.col("bucket")).try_cast(
        "int"
    )
    return F.coalesce(
        index, F.raise_error("The rating model holds at most 2^31 ids per side")
    )


def _with_indices(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add the integer index of ``key`` as column ``name``. ALS initialises its factors in user index order."""
    bucket = hash_bucket(_SLOT_BUCKETS, key)
    position = F.dense_rank().over(Window.partitionBy("bucket").orderBy(key))
    # Add the bucket column after repartitioning to keep it out of the shuffle.
    bucketed = rows.repartition(bucket).withColumn("bucket", bucket)
    return bucketed.select(*rows.columns, _sequential_index(position).alias(name))


def _hashed_index() -> Column:
    return hash_bucket(_HASHED_SLOTS, "product_id")


class _IndexedRatings:
    """Ratings with user and product ids mapped to the 32-bit indices (slots) that Spark ALS requires.

    Every id has exactly one index, so the model is the same at any data size. ALS holds all ratings for
    an id in a single task, together with the factors of the corresponding users or products.
    """

    def __init__(self, ratings: DataFrame) -> None:
        self.spark = ratings.sparkSession
        if ratings.count() <= _FEW_RATINGS:
            self._encode_few(ratings)
        else:
            self._encode_many(ratings)

    def _encode_few(self, ratings: DataFrame) -> None:
        """Index a small dataset by joining it to lookup tables that are small enough to broadcast."""
        ratings, self.size = materialize_with_metrics(ratings, F.count("*"))
        self.users, self.products = run_concurrently(
            self.spark,
            partial(self._slots, ratings, "user_id"),
            partial(self._slots, ratings, "product_id"),
        )
        for key, lookup, column in (
            ("user_id", self.users, "user"),
            ("product_id", self.products, "item"),
        ):
            ratings = join_dimension(
                ratings, lookup.select(key, F.col("id").alias(column)), key
            ).drop(key)
        # Materialise so that ALS does not run these joins twice.
        self.cells = materialize(ratings)

    def _encode_many(self, ratings: DataFrame) -> None:
        """Index a large dataset, shuffling and materialising the ratings only once to assign user indices.

        A product's index is the hash of its id, so only the few products with hash collisions need a lookup.
        """
        ratings, self.size = materialize_with_metrics(
            _with_indices(ratings, "user_id", "user"), F.count("*")
        )
        by_user = ratings.groupBy(F.col("user").alias("id"))
        self.users = by_user.agg(
            F.min("user_id").alias("user_id"), F.count("*").alias("n_ratings")
        )
        self.products, n_remapped = materialize_with_metrics(
            self._product_slots(ratings), F.count_if(F.col("id") < 0)
        )

        remapped = self.products.filter("id < 0").select("product_id", "id")
        can_broadcast = n_remapped <= _MOST_BROADCAST_SLOTS
        item_index = _hashed_index()
        if n_remapped:
            ratings = join_dimension(
                ratings,
                F.broadcast(remapped) if can_broadcast else remapped,
                "product_id",
                "left",
            )
            item_index = F.coalesce("id", item_index)
        indexed = ratings.dropna(subset=["user_id", "product_id"]).withColumn(
            "item", item_index
        )
        indexed = indexed.drop("user_id", "product_id", "id")
        # ALS reads its input twice, so materialise after a shuffle join to avoid repeating the shuffle.
        self.cells = indexed if can_broadcast else materialize(indexed)

    def model(
        self, settings: AlsSettings, seed: int, single_use: bool = False
    ) -> RatingModel:
        """Fit a model on all indexed ratings."""
        if self.size:
            fitted = self._fit(
                self.cells,
                settings,
                seed,
                choose_partition_count(self.size, _ratings_per_block(settings)),
            )
            user_factors = fitted.userFactors
            product_factors = fitted.itemFactors
        else:
            user_factors = product_factors = create_small_df(
                self.spark, [], "id int, features array<float>"
            )
        users = self._decoded(user_factors, self.users, "user_id")
        products = self._decoded(product_factors, self.products, "product_id")
        if not single_use:
            factor_dfs = (
                df.withColumn("factors", _as_doubles("factors"))
                for df in (users, products)
            )
            users, products = run_concurrently(
                self.spark, *(partial(materialize, df) for df in factor_dfs)
            )
        return RatingModel(users, products, settings)

    def validation_errors(
        self, grid: Sequence[AlsSettings], seed: int, parallelism: int
    ) -> dict[AlsSettings, float | None]:
        """Fit each candidate on the ``train`` split and return its RMSE on the remaining ratings."""
        rmse_by_settings = dict.fromkeys(grid)
        train_df = self.cells.filter("split = 'train'")
        validation_df = self.cells.filter("split = 'test'")
        if train_df.isEmpty():
            return rmse_by_settings

        def choose_block_count(settings: AlsSettings) -> int:
            """Prefer fewer, larger blocks: they are cheaper, and concurrent trials already saturate the cores."""
            max_ratings = _ratings_per_block(settings)
            return math.ceil(
                max(
                    self.size / max_ratings,
                    choose_partition_count(self.size, max_ratings) / 3,
                )
            )

        def evaluate(settings: AlsSettings) -> float | None:
            return compute_rmse(
                self._fit(
                    train_df, settings, seed, choose_block_count(settings)
                ).transform(validation_df)
            )

        if min(map(self._checkpoint_interval, grid)) < _LONGEST_CHECKPOINT_INTERVAL:
            # Once the cores are saturated, running more large trials concurrently only uses more disk.
            cores = self.spark.sparkContext.defaultParallelism
            parallelism = min(
                parallelism, math.ceil(cores / min(map(choose_block_count, grid)))
            )
        slowest_first = sorted(
            grid, key=lambda settings: -settings.factor_rank * settings.max_iter
        )
        results = run_concurrently(
            self.spark,
            *(partial(evaluate, settings) for settings in slowest_first),
            limit=parallelism,
        )
        return rmse_by_settings | dict(zip(slowest_first, results, strict=True))

    def _checkpoint_interval(self, settings: AlsSettings) -> int:
        return min(
            max(_LOAD_PER_CHECKPOINT // (self.size * settings.factor_rank), 1),
            _LONGEST_CHECKPOINT_INTERVAL,
        )

    def _fit(
        self, cells: DataFrame, settings: AlsSettings, seed: int, n_blocks: int
    ) -> ALSModel:
        if self._checkpoint_interval(settings) < _LONGEST_CHECKPOINT_INTERVAL:
            # Earlier fits leave behind rating blocks, factors and shuffle files written since their last checkpoint.
            release_unused_resources(self.spark)
        n_blocks = min(n_blocks, _MOST_BLOCKS)
        als = ALS(
            rank=settings.factor_rank,
            regParam=settings.reg_param,
            maxIter=settings.max_iter,
            nonnegative=True,
            coldStartStrategy="drop",
            numUserBlocks=n_blocks,
            numItemBlocks=n_blocks,
            checkpointInterval=self._checkpoint_interval(settings),
            seed=seed,
        )
        return als.fit(cells)

    @staticmethod
    def _slots(ratings: DataFrame, key: str) -> DataFrame:
        return materialize(
            _with_indices(
                ratings.groupBy(key).agg(F.count("*").alias("n_ratings")), key, "id"
            )
        )

    @staticmethod
    def _product_slots(ratings: DataFrame) -> DataFrame:
        """Index products by hash. On a collision, the smallest id keeps the hash and the rest get negative indices."""
        counts = (
            ratings.dropna(subset=["product_id"])
            .groupBy("product_id")
            .agg(F.count("*").alias("n_ratings"))
        )
        bucket = _hashed_index() % _SLOT_BUCKETS
        hashed = counts.repartition(bucket).withColumns(
            {"bucket": bucket, "hash": _hashed_index()}
        )
        window = Window.partitionBy("bucket").orderBy("hash", "product_id")
        is_collision = F.lag("hash").over(window) == F.col("hash")
        index = F.when(
            is_collision, -1 - _sequential_index(F.row_number().over(window))
        ).otherwise(F.col("hash"))
        return hashed.select("product_id", "n_ratings", index.alias("id"))

    @staticmethod
    def _decoded(factors: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
        return lookup.join(factors, "id").select(
            key, "n_ratings", F.col("features").alias("factors")
        )
