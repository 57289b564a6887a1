"""Exact, repeatable stratified splits and their audits.

Quotas follow the largest-remainder rule on the per-class counts: with ``N`` rows of which
``n_c`` are in class ``c`` and ``k`` rows to take, a class gets ``floor(n_c * k / N)`` and the
classes with the largest remainders ``(n_c * k) mod N`` get one more each, ties going to the
smaller label, until ``k`` is reached. The arithmetic is exact (``decimal(38,0)``), and it runs
on the small per-class table. Membership then follows a seeded hash of each row's key, ranked
inside its class by :func:`pixelfold.operators.ranking.positions`, so the result depends only on
the seed and the rows, never on file order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelfold.functions.hashing import seeded_hash
from pixelfold.operators.ranking import positions

SPLITS = ("train", "val", "test")
DEC = "decimal(38,0)"
# Classes whose quotas and bounds are broadcast.
MOST_CLASSES = 1_000_000


def _largest_remainder(counts: DataFrame, n_col: str, total: Column, take: Column, label: str, out: str) -> DataFrame:
    """Adds ``out``: the class quota of ``take`` rows out of ``total`` by largest remainders."""
    n = F.col(n_col).cast(DEC)
    prod = n * take.cast(DEC)
    tot = total.cast(DEC)
    safe_tot = F.when(tot > 0, tot).otherwise(F.lit(1).cast(DEC))
    base = F.floor(prod / safe_tot).cast("bigint")
    rem = (prod - F.floor(prod / safe_tot).cast(DEC) * safe_tot).cast(DEC)
    everything = Window.partitionBy(F.lit(0))
    ranked = (
        counts.withColumn("_base", F.when(tot > 0, base).otherwise(F.lit(0).cast("bigint")))
        .withColumn("_rem", rem)
        .withColumn("_short", take.cast("bigint") - F.sum("_base").over(everything))
        .withColumn(
            "_rank",
            F.row_number().over(everything.orderBy(F.desc("_rem"), F.asc(label))),
        )
    )
    return ranked.withColumn(
        out, F.col("_base") + F.when(F.col("_rank") <= F.col("_short"), 1).otherwise(0)
    ).drop("_base", "_rem", "_short", "_rank")


def if_small(per_class: DataFrame, most_rows: int = MOST_CLASSES) -> DataFrame:
    """Marks a table of one row per class for broadcasting, unless it has more than ``most_rows`` rows."""
    return F.broadcast(per_class) if per_class.limit(most_rows + 1).count() <= most_rows else per_class


def class_sizes(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per class: ``label, n``."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def holdout_quotas(sizes: DataFrame, train_size: float = 0.7, label: str = "label") -> DataFrame:
    """Per-class training quota ``train_n`` for a two-way split of ``floor(train_size * N)``."""
    num, den = _fraction(train_size)
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("n").over(everything)
    with_total = sizes.withColumn("_N", total)
    k = F.floor(F.col("_N").cast(DEC) * num / den).cast("bigint")
    return _largest_remainder(with_total.withColumn("_k", k), "n", F.col("_N"), F.col("_k"), label, "train_n").drop("_N", "_k")


def three_way_quotas(
    sizes: DataFrame, fractions: tuple[float, float, float] = (0.7, 0.15, 0.15), label: str = "label"
) -> DataFrame:
    """Per-class ``train_n, val_n, test_n``.

    Training takes ``floor(train * N)`` rows; of the ``M`` left, validation takes
    ``floor(M * val / (val + test))`` by the same rule over the remaining class counts and test
    the rest. With 15/15 that is ``floor(M / 2)``.
    """
    train_q = holdout_quotas(sizes, fractions[0], label)
    everything = Window.partitionBy(F.lit(0))
    rest = train_q.withColumn("_r", F.col("n") - F.col("train_n")).withColumn(
        "_M", F.sum("_r").over(everything)
    )
    vnum, vden = _fraction(fractions[1] / (fractions[1] + fractions[2]))
    rest = rest.withColumn("_v", F.floor(F.col("_M").cast(DEC) * vnum / vden).cast("bigint"))
    both = _largest_remainder(rest, "_r", F.col("_M"), F.col("_v"), label, "val_n")
    return both.withColumn("test_n", F.col("_r") - F.col("val_n")).drop("_r", "_M", "_v")


def _fraction(x: float) -> tuple[int, int]:
    """An exact ratio for a decimal fraction such as 0.7 (7/10) or 0.5 (1/2)."""
    from fractions import Fraction

    f = Fraction(str(x)).limit_denominator(10**9)
    return f.numerator, f.denominator


def _ranked(df: DataFrame, label: str, key: str, seed: int, n_groups: int | None) -> DataFrame:
    return positions(
        df.withColumn("_h", seeded_hash(seed, key)),
        order=["_h", key],
        groups=[label],
        out="_pos",
        max_groups=n_groups,
    ).drop("_h")


def stratified_split(
    df: DataFrame, label: str = "label", key: str = "filepath", train_size: float = 0.7, seed: int = 42
) -> DataFrame:
    """Adds ``split``: ``train`` for the class quota of the seeded order, ``rest`` otherwise."""
    quotas = holdout_quotas(class_sizes(df, label), train_size, label).select(label, "train_n")
    n_classes = quotas.count()
    ranked = _ranked(df, label, key, seed, n_classes)
    joined = ranked.join(F.broadcast(quotas) if n_classes <= MOST_CLASSES else quotas, label)
    return joined.withColumn(
        "split", F.when(F.col("_pos") < F.col("train_n"), "train").otherwise("rest")
    ).drop("_pos", "train_n")


def train_val_test_split(
    df: DataFrame,
    label: str = "label",
    key: str = "filepath",
    fractions: tuple[float, float, float] = (0.7, 0.15, 0.15),
    seed: int = 42,
) -> DataFrame:
    """Adds ``split`` in ``train, val, test`` with exact per-class counts (see module doc)."""
    quotas = three_way_quotas(class_sizes(df, label), fractions, label).select(
        label, "train_n", "val_n"
    )
    n_classes = quotas.count()
    ranked = _ranked(df, label, key, seed, n_classes)
    joined = ranked.join(F.broadcast(quotas) if n_classes <= MOST_CLASSES else quotas, label)
    pos = F.col("_pos")
    split = (
        F.when(pos < F.col("train_n"), "train")
        .when(pos < F.col("train_n") + F.col("val_n"), "val")
        .otherwise("test")
    )
    return joined.withColumn("split", split).drop("_pos", "train_n", "val_n")


def extended_split(saved: DataFrame, files: DataFrame, label: str = "label", key: str = "filepath", seed: int = 42) -> DataFrame:
    """``key, label, split`` of the ``files`` that ``saved`` doesn't hold, divided among themselves by :func:`train_val_test_split`.

    Saved rows keep their part, whatever a delivery adds to their class. A file that is listed repeatedly counts once.
    """
    new = files.select(key, label).dropDuplicates([key]).join(saved.select(key), key, "left_anti")
    return train_val_test_split(new, label, key, seed=seed).select(key, label, "split")


def split_bounds(splits: DataFrame, label: str = "label", key: str = "filepath", seed: int = 42) -> DataFrame:
    """``label, last_train, last_val``: where the parts of :func:`train_val_test_split` end in each class's seeded order.

    One row per class tells the part of any of its rows, so rows with large columns need no join by key.
    """
    place = F.struct(seeded_hash(seed, key).alias("h"), F.col(key).alias("key"))
    return splits.groupBy(label).agg(*[F.max(F.when(F.col("split") == s, place)).alias(f"last_{s}") for s in ("train", "val")])


def with_split(df: DataFrame, bounds: DataFrame, label: str = "label", key: str = "filepath", seed: int = 42) -> DataFrame:
    """Adds ``split`` to rows that were split with ``seed``, from the bounds of their classes."""
    place = F.struct(seeded_hash(seed, key).alias("h"), F.col(key).alias("key"))
    split = F.when(place <= F.col("last_train"), "train").when(place <= F.col("last_val"), "val").otherwise("test")
    return df.join(if_small(bounds), label).withColumn("split", split).drop("last_train", "last_val")


def seeded_shuffle(df: DataFrame, key: str = "filepath", seed: int = 42) -> DataFrame:
    """Adds ``position``: a permutation 0..N-1 fixed by the seed and the keys."""
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    return positions(hashed, order=["_h", key], out="position").drop("_h")


def split_count_report(splits: DataFrame, label: str = "label") -> DataFrame:
    """``label, original, train, val, test``: rows per class overall and per split (0 if absent)."""
    pivoted = splits.groupBy(label).pivot("split", list(SPLITS)).agg(F.count(F.lit(1)))
    cols = [F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in SPLITS]
    out = pivoted.select(label, *cols)
    return out.select(
        label, (F.col("train") + F.col("val") + F.col("test")).alias("original"), *SPLITS
    )


def split_proportion_report(splits: DataFrame, label: str = "label") -> DataFrame:
    """Each class's share of the whole manifest and of every split; NULL for an empty split."""
    counts = split_count_report(splits, label)
    everything = Window.partitionBy(F.lit(0))
    cols = []
    for c in ("original", *SPLITS):
        total = F.sum(c).over(everything)
        cols.append(F.when(total > 0, F.col(c) / total).cast("double").alias(c))
    return counts.select(label, *cols)


def split_sizes(splits: DataFrame) -> DataFrame:
    """``split, n`` for train, val and test, with 0 for an empty split."""
    spark = splits.sparkSession
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    counts = splits.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    return names.join(counts, "split", "left").select(
        "split", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def low_sample_classes(count_report: DataFrame, threshold: int = 5, label: str = "label") -> DataFrame:
    """``label, split, n`` for classes with fewer than ``threshold`` rows in val or test."""
    long = count_report.unpivot([label], ["val", "test"], "split", "n")
    return long.filter(F.col("n") < threshold).select(label, "split", F.col("n").cast("bigint"))


def assign_batches(
    splits: DataFrame,
    key: str = "filepath",
    epochs: int = 20,
    batch_size: int = 32,
    seed: int = 42,
) -> DataFrame:
    """``filepath, split, epoch, batch_id`` for train and val rows in every epoch.

    Training rows take a fresh seeded permutation per epoch; validation rows keep key order,
    the same in every epoch. ``batch_id = position div batch_size``, so each batch is full
    except the last one of a split and epoch.
    """
    train = splits.filter(F.col("split") == "train").select(key, "split")
    val = splits.filter(F.col("split") == "val").select(key, "split")
    per_epoch = train.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    per_epoch = per_epoch.withColumn("_h", seeded_hash(seed, F.col("epoch"), F.col(key)))
    train_pos = positions(per_epoch, order=["_h", key], groups=["epoch"], out="position", max_groups=epochs).drop("_h")
    val_pos = positions(val, order=[key], out="position").withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs)))
    )
    both = train_pos.unionByName(val_pos)
    return both.select(
        key,
        "split",
        F.col("epoch").cast("int"),
        F.floor(F.col("position") / batch_size).cast("bigint").alias("batch_id"),
    )


def membership_audit(manifest: DataFrame, assigned: DataFrame, train_size: float = 0.7, label: str = "label", key: str = "filepath") -> DataFrame:
    """``label, n, n_missing, n_repeated, n_foreign, max_gap, passed`` for every class of the manifest or the assignment.

    ``n`` counts the manifest's rows, ``n_missing`` those in no split, ``n_repeated`` the keys assigned more than once and
    ``n_foreign`` assigned keys outside the manifest. ``max_gap`` is the largest difference between a split's rows and its
    unrounded quota: training takes ``train_size`` of all rows, and validation and test share what it leaves. An assignment
    is sound if nothing is missing, repeated or foreign and no gap exceeds one row.
    """
    per_key = assigned.groupBy(key).agg(F.first(label).alias("_label"), F.count("*").alias("_times"), *[F.count_if(F.col("split") == s).alias(s) for s in SPLITS])
    both = manifest.select(key, label).withColumn("_listed", F.lit(True)).join(per_key, key, "full")
    listed, times = F.col("_listed").isNotNull(), F.coalesce("_times", F.lit(0))
    per_class = both.groupBy(F.coalesce(label, "_label").alias(label)).agg(
        F.count_if(listed).alias("n"), F.count_if(times == 0).alias("n_missing"), F.count_if(times > 1).alias("n_repeated"),
        F.count_if(~listed).alias("n_foreign"), *[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in SPLITS],
    )
    everything = Window.partitionBy(F.lit(0))  # one row per class
    total, left = F.sum("n").over(everything), F.greatest(F.col("n") - F.col("train"), F.lit(0))
    num, den = _fraction(train_size)
    sized = per_class.withColumn("_left", left).withColumn("_total", total).withColumn("_rest", F.sum("_left").over(everything))
    quota = {
        "train": F.try_divide(F.col("n") * F.floor(F.col("_total") * num / den), "_total"),
        "val": F.try_divide(F.col("_left") * F.floor(F.col("_rest") / 2), "_rest"),
    }
    quota["test"] = F.col("_left") - F.coalesce(quota["val"], F.lit(0))
    gaps = F.greatest(*[F.abs(F.col(s) - F.coalesce(q, F.lit(0.0))) for s, q in quota.items()]).cast("double")
    out = sized.withColumn("max_gap", gaps)
    clean = (F.col("n_missing") + F.col("n_repeated") + F.col("n_foreign") == 0) & (F.col("max_gap") <= 1)
    return out.select(label, "n", "n_missing", "n_repeated", "n_foreign", "max_gap", clean.alias("passed"))
