"""Shared imputation and encoding of predictors, applied to each dataset with its own training statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    map_from_entries,
    min_by,
    struct,
)

from cohortspark.ml.datasets import (
    CATEGORICAL,
    NUMERIC,
    ROW_COLUMNS,
    cells,
    is_training,
    load_modelling_rows,
)
from cohortspark.ml.scaling import (
    learn_scales,
    fill_mean_sql,
    standard_score,
    with_scales,
)
from cohortspark.operators.ordering import with_row_number
from cohortspark.operators.staging import checkpoint_eagerly, collect_summary
from cohortspark.sources import folders
from cohortspark.sources.stored import VersionedFolder

# Maximum number of categories in a broadcast lookup, per dataset and predictor.
BROADCAST_CATEGORIES = 1_000


def _count_categories(training: DataFrame) -> DataFrame:
    return (
        cells(training, ["dataset"], CATEGORICAL)
        .groupBy("dataset", "predictor", "value")
        .count()
    )


def _with_predictor_aggregates(
    rows: DataFrame, categories: DataFrame, name: str, figure: Column
) -> DataFrame:
    """Add struct column `name` holding the aggregate `figure` for each categorical predictor in the row's dataset."""
    fields = ", ".join(
        f"figures['{predictor}'] AS {predictor}" for predictor in CATEGORICAL
    )
    dataset_aggregates = (
        categories.groupBy("dataset", "predictor")
        .agg(figure.alias("figure"))
        .groupBy("dataset")
        .agg(
            map_from_entries(collect_list(struct("predictor", "figure"))).alias(
                "figures"
            )
        )
        .selectExpr("dataset", f"struct({fields}) AS {name}")
    )
    return rows.join(broadcast(dataset_aggregates), "dataset", "left")


def fill_mean_mode(rows: DataFrame, training: DataFrame) -> DataFrame:
    """Fill nulls with the dataset's training mean or mode, and count the filled values in `n_imputed`."""
    non_null_counts = _count_categories(training).filter(col("value").isNotNull())
    mode = min_by("value", struct(-col("count"), "value"))
    fill_exprs = {name: fill_mean_sql(name) for name in NUMERIC}
    fill_exprs |= {name: f"coalesce({name}, modes.{name})" for name in CATEGORICAL}
    n_imputed = " + ".join(
        f"INT({name} IS NULL AND {value} IS NOT NULL)"
        for name, value in fill_exprs.items()
    )
    return (
        with_scales(rows, learn_scales(training, "dataset"), "dataset")
        .transform(_with_predictor_aggregates, non_null_counts, "modes", mode)
        .selectExpr(
            *ROW_COLUMNS,
            f"{n_imputed} AS n_imputed",
            *[f"{v} AS {name}" for name, v in fill_exprs.items()],
        )
    )


def store_encoding(training: DataFrame, output: str) -> None:
    """Fit and write each dataset's `scales` and one-hot category indices (`positions`), most frequent first."""
    order = [desc("count"), "value"]
    ranked = with_row_number(
        _count_categories(training), "number", order, by=["dataset", "predictor"]
    )
    positions = ranked.selectExpr(
        "dataset", "predictor", "value", "INT(number - 1) AS position"
    )
    with VersionedFolder(training.sparkSession, output).new_version() as path:
        learn_scales(training, "dataset").write.parquet(
            folders.join_path(path, "scales")
        )
        positions.write.parquet(folders.join_path(path, "positions"))


def _with_rare_category_index(
    rows: DataFrame, positions: DataFrame, value: Column, name: str
) -> DataFrame:
    """Add column `name` with the category index of each non-null `value`.

    A value that was rare or unseen in training may be frequent in `rows` and skew the join. The hot keys are
    therefore resolved by a broadcast join, and rows that need no further lookup are salted to spread them evenly.
    """
    join_keys = ["dataset", "value"]
    keyed_rows = rows.withColumn("value", value)
    counts = keyed_rows.dropna(subset="value").groupBy(join_keys).count()
    hot_keys = counts.orderBy(desc("count"), *join_keys).limit(BROADCAST_CATEGORIES)
    lookup = checkpoint_eagerly(
        hot_keys.join(positions, join_keys, "left").selectExpr(
            *join_keys, "count", "position AS early"
        )
    )
    salt = expr(
        "IF(value IS NULL OR count IS NOT NULL, xxhash64(pidm, census_year), 0)"
    )
    salted = keyed_rows.join(broadcast(lookup), join_keys, "left").withColumn(
        "salt", salt
    )
    joined = salted.join(
        positions.withColumn("salt", lit(0).cast("long")), [*join_keys, "salt"], "left"
    )
    return joined.select(*rows.columns, coalesce("early", "position").alias(name))


def apply_encoding(rows: DataFrame, encoding_folder: str) -> DataFrame:
    """Encode the predictors as z-scores and one-hot indices; unseen categories share the next unused index.

    The most frequent categories of all predictors are broadcast together. Only predictors with more than
    `BROADCAST_CATEGORIES` categories need a separate join.
    """
    spark = rows.sparkSession
    (path,) = VersionedFolder(spark, encoding_folder).required_paths()
    # Nulls never match in an array lookup or a join. No category is an empty string, so it is a safe sentinel.
    positions = spark.read.parquet(folders.join_path(path, "positions")).fillna(
        "", ["value"]
    )
    frequent_sql = f"collect_list(IF(position < {BROADCAST_CATEGORIES}, struct(position, value), NULL))"
    vocabulary = expr(
        f"struct(sort_array({frequent_sql}).value AS frequent, count(*) AS size)"
    )
    rows = _with_predictor_aggregates(rows, positions, "known", vocabulary)
    index_sql = {
        name: f"nullif(array_position(known.{name}.frequent, nvl({name}, '')), 0) - 1"
        for name in CATEGORICAL
    }

    rare_categories = positions.filter(col("position") >= BROADCAST_CATEGORIES)
    for (name,) in collect_summary(rare_categories.select("predictor").distinct()):
        lookup = rare_categories.filter(col("predictor") == name).select(
            "dataset", "value", "position"
        )
        rows = _with_rare_category_index(
            rows,
            lookup,
            expr(f"IF({index_sql[name]} IS NULL, nvl({name}, ''), NULL)"),
            f"{name}_at",
        )
        index_sql[name] += f", {name}_at"
    return with_scales(
        rows, spark.read.parquet(folders.join_path(path, "scales")), "dataset"
    ).selectExpr(
        *ROW_COLUMNS,
        *[f"{standard_score(name)} AS {name}" for name in NUMERIC],
        *[
            f"INT(coalesce({index_sql[name]}, known.{name}.size, 0)) AS {name}"
            for name in CATEGORICAL
        ],
    )


def mean_mode_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the modelling rows with mean/mode imputation, the baseline for chained imputation."""
    rows = checkpoint_eagerly(load_modelling_rows(spark, folder))
    return fill_mean_mode(rows, rows.filter(is_training()))


def encoded_feature_matrix(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Encode all four datasets as non-null numeric features. The encoding is saved to `output` for later scoring."""
    output = output or folders.new_run_folder(spark, "encoding")
    rows = checkpoint_eagerly(load_modelling_rows(spark, folder))
    store_encoding(rows.filter(is_training()), output)
    return apply_encoding(rows, output)
