"""Dataset profile queries: headers, class balance, sizes, bands, exemplars and quality flags.

Each function takes ``(spark, folder)``; the SQL constants state the same results in DuckDB over
views named after the tables. Only the first bytes of each file travel through the manifest's
shuffle; the quality report decodes just its small per-class sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.operators import profile as P
from pixelfold.operators.duplicates import duplicate_report
from pixelfold.plans.common import MANIFEST_SQL, class_folders, current_image_files, image_manifest, labelled_images
from pixelfold.session import fresh_dir
from pixelfold.sources.images import load_images, probe_images

# Smallest side of a full-size photo; the collection's thumbnails use 24.
SMALL_SIDE = 24

# Relative standard deviation of the distinct-count sketches (2^14 registers). Spark keeps a
# sketch as one aggregation buffer column per 64-bit word, so much finer settings make plans
# with tens of thousands of columns; small counts are made exact instead.
APPROX_RSD = 0.01

# DuckDB: header fields of every manifest file.
METADATA_SQL = f"""
WITH m AS ({MANIFEST_SQL}),
f AS (
  SELECT m.filepath, m.label, i.content, octet_length(i.content) AS size, hex(i.content) AS h
  FROM m JOIN image_files i ON i.path = m.filepath AND i.modification_time = m.modification_time
  QUALIFY row_number() OVER (PARTITION BY m.filepath) = 1
),
p AS (
  SELECT *,
    size >= 29 AND substr(h, 1, 16) = '89504E470D0A1A0A' AND substr(h, 25, 8) = '49484452' AS is_png,
    CASE WHEN size >= 29 THEN TRY_CAST('0x' || substr(h, 51, 2) AS INTEGER) END AS ct,
    size >= 30 AND substr(h, 1, 4) = '424D'
      AND TRY_CAST('0x' || substr(h, 35, 2) || substr(h, 33, 2) || substr(h, 31, 2) || substr(h, 29, 2) AS BIGINT) = 40 AS is_bmp
  FROM f
),
q AS (
  SELECT *, is_png AND ct IN (0, 2, 3, 4, 6) AS png_ok,
    TRY_CAST('0x' || substr(h, 43, 2) || substr(h, 41, 2) || substr(h, 39, 2) || substr(h, 37, 2) AS BIGINT) AS bw,
    TRY_CAST('0x' || substr(h, 51, 2) || substr(h, 49, 2) || substr(h, 47, 2) || substr(h, 45, 2) AS BIGINT) AS bh
  FROM p
)
SELECT filepath, label,
  (CASE WHEN png_ok THEN TRY_CAST('0x' || substr(h, 33, 8) AS BIGINT)
        WHEN is_bmp THEN abs(CASE WHEN bw >= 2147483648 THEN bw - 4294967296 ELSE bw END) END)::INTEGER AS width,
  (CASE WHEN png_ok THEN TRY_CAST('0x' || substr(h, 41, 8) AS BIGINT)
        WHEN is_bmp THEN abs(CASE WHEN bh >= 2147483648 THEN bh - 4294967296 ELSE bh END) END)::INTEGER AS height,
  (CASE WHEN png_ok THEN CASE ct WHEN 0 THEN 1 WHEN 2 THEN 3 WHEN 3 THEN 1 WHEN 4 THEN 2 WHEN 6 THEN 4 END
        WHEN is_bmp THEN 3 END)::INTEGER AS channels,
  CASE WHEN png_ok THEN CASE ct WHEN 0 THEN 'L' WHEN 2 THEN 'RGB' WHEN 3 THEN 'P' WHEN 4 THEN 'LA' WHEN 6 THEN 'RGBA' END
       WHEN is_bmp THEN 'RGB' END AS mode,
  CASE WHEN png_ok THEN 'PNG' WHEN is_bmp THEN 'BMP' END AS format,
  (png_ok OR is_bmp) AS readable
FROM q
"""

PROBE_IMAGES_SQL = f"SELECT *, NOT readable AS has_error FROM ({METADATA_SQL})"

UNREADABLE_IMAGES_SQL = f"SELECT filepath, label FROM ({METADATA_SQL}) WHERE NOT readable"

DIMENSION_STATS_SQL = f"""
SELECT count(DISTINCT (width, height))::BIGINT AS unique_sizes, min(width) AS min_width,
       max(width) AS max_width, min(height) AS min_height, max(height) AS max_height
FROM ({METADATA_SQL}) WHERE readable
"""

MOST_COMMON_SIZE_SQL = f"""
SELECT width, height, count(*)::BIGINT AS n FROM ({METADATA_SQL}) WHERE readable
GROUP BY width, height ORDER BY n DESC, width, height LIMIT 1
"""

CHANNEL_DISTRIBUTION_SQL = f"""
SELECT channels,
  CASE channels WHEN 1 THEN 'Grayscale' WHEN 3 THEN 'RGB' WHEN 4 THEN 'RGBA' ELSE 'Other' END AS kind,
  count(*)::BIGINT AS n
FROM ({METADATA_SQL}) WHERE readable GROUP BY channels
"""

FLAG_SMALL_IMAGES_SQL = f"""
SELECT filepath, width, height, (width < {SMALL_SIDE} OR height < {SMALL_SIDE}) AS is_small
FROM ({METADATA_SQL}) WHERE readable
"""

SAMPLE_PER_CLASS_SQL = f"""
SELECT filepath, label, width, height FROM ({METADATA_SQL}) WHERE readable
QUALIFY row_number() OVER (PARTITION BY label ORDER BY filepath) <= 2
"""

_CLASSES_SQL = f"SELECT name AS label FROM class_folders UNION SELECT label FROM ({MANIFEST_SQL})"

CLASS_COUNTS_SQL = f"""
SELECT c.label, count(m.filepath)::BIGINT AS n
FROM ({_CLASSES_SQL}) c LEFT JOIN ({MANIFEST_SQL}) m USING (label) GROUP BY c.label
"""

CLASS_DISTRIBUTION_SQL = f"""
SELECT label, n, CASE WHEN sum(n) OVER () > 0 THEN 100.0 * n / sum(n) OVER () END AS pct,
       (sum(n) OVER ())::BIGINT AS total_images, (count(*) OVER ())::BIGINT AS n_classes
FROM ({CLASS_COUNTS_SQL})
"""

CLASS_BALANCE_SQL = f"""
SELECT min(n)::BIGINT AS min_n, max(n)::BIGINT AS max_n, avg(n) AS mean_n, stddev_pop(n) AS std_n,
       CASE WHEN min(n) > 0 THEN max(n) / min(n) WHEN min(n) = 0 THEN 'Infinity'::DOUBLE END AS imbalance_ratio
FROM ({CLASS_COUNTS_SQL})
"""

CLASS_EXEMPLARS_SQL = f"""
WITH md AS ({METADATA_SQL}),
firsts AS (
  SELECT label, count(*) AS n, min(filepath) AS filepath FROM md GROUP BY label
)
SELECT c.label, coalesce(f.n, 0)::BIGINT AS n, f.filepath,
       CASE WHEN md.readable THEN md.width END AS width,
       CASE WHEN md.readable THEN md.height END AS height,
       CASE WHEN md.readable THEN md.mode END AS mode,
       CASE WHEN coalesce(f.n, 0) = 0 THEN 'no images' WHEN NOT md.readable THEN 'load error' ELSE 'ok' END AS status
FROM ({_CLASSES_SQL}) c LEFT JOIN firsts f USING (label) LEFT JOIN md ON md.filepath = f.filepath
"""

PROFILE_DATASET_SQL = f"""
WITH md AS ({METADATA_SQL}),
per AS (
  SELECT label, count(*) AS n, count(*) FILTER (WHERE NOT readable) AS n_unreadable,
         count(*) FILTER (WHERE readable AND (width < {SMALL_SIDE} OR height < {SMALL_SIDE})) AS n_small,
         min(filepath) FILTER (WHERE readable) AS first_filepath
  FROM md GROUP BY label
)
SELECT c.label, coalesce(p.n, 0)::BIGINT AS n,
       CASE WHEN sum(coalesce(p.n, 0)) OVER () > 0 THEN 100.0 * coalesce(p.n, 0) / sum(coalesce(p.n, 0)) OVER () END AS pct,
       coalesce(p.n_unreadable, 0)::BIGINT AS n_unreadable, coalesce(p.n_small, 0)::BIGINT AS n_small,
       p.first_filepath
FROM ({_CLASSES_SQL}) c LEFT JOIN per p USING (label)
"""


def image_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest with header fields: ``filepath, label, width, height, channels, mode, format, readable, error``."""
    m = image_manifest(spark, folder, with_header=True)
    return probe_images(m, "header").drop("header", "modification_time", "length", "extension")


def probe_images_query(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Job: write the image metadata table and return it."""
    out = output or fresh_dir(spark, "image_metadata")
    image_metadata(spark, folder).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def unreadable_images_query(spark: SparkSession, folder: str) -> DataFrame:
    return P.unreadable_images(image_metadata(spark, folder))


def dimension_stats_query(spark: SparkSession, folder: str) -> DataFrame:
    return P.dimension_stats(image_metadata(spark, folder))


def most_common_size_query(spark: SparkSession, folder: str) -> DataFrame:
    return P.most_common_size(image_metadata(spark, folder))


def channel_distribution_query(spark: SparkSession, folder: str) -> DataFrame:
    return P.channel_distribution(image_metadata(spark, folder))


def flag_small_images_query(spark: SparkSession, folder: str) -> DataFrame:
    return P.flag_small_images(image_metadata(spark, folder), min_side=SMALL_SIDE)


def sample_per_class_query(spark: SparkSession, folder: str) -> DataFrame:
    s = P.sample_per_class(image_metadata(spark, folder), k=2)
    return s.select("filepath", "label", "width", "height")


def class_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return P.class_counts(image_manifest(spark, folder), class_folders(spark, folder))


def class_distribution_query(spark: SparkSession, folder: str) -> DataFrame:
    return P.class_distribution(P.class_counts(image_manifest(spark, folder), class_folders(spark, folder)))


def class_balance_query(spark: SparkSession, folder: str) -> DataFrame:
    return P.class_balance(P.class_counts(image_manifest(spark, folder), class_folders(spark, folder)))


def class_exemplars_query(spark: SparkSession, folder: str) -> DataFrame:
    return P.class_exemplars(image_metadata(spark, folder), class_folders(spark, folder))


def profile_dataset(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Job: profile the labelled folder.

    Writes the image metadata table once, then from it the unreadable-file report, the class
    balance and the size summaries under ``output``. Returns the per-class profile: ``label, n,
    pct, n_unreadable, n_small, first_filepath``.
    """
    out = output or fresh_dir(spark, "profile_dataset")
    image_metadata(spark, folder).write.mode("errorifexists").parquet(f"{out}/metadata")
    meta = spark.read.parquet(f"{out}/metadata")
    names = class_folders(spark, folder)
    P.unreadable_images(meta).write.mode("errorifexists").parquet(f"{out}/unreadable")
    P.class_balance(P.class_counts(meta, names)).write.mode("errorifexists").parquet(f"{out}/class_balance")
    P.dimension_stats(meta).write.mode("errorifexists").parquet(f"{out}/dimension_stats")
    P.channel_distribution(meta).write.mode("errorifexists").parquet(f"{out}/channel_distribution")
    P.class_profile(meta, names, min_side=SMALL_SIDE).write.mode("errorifexists").parquet(f"{out}/classes")
    return spark.read.parquet(f"{out}/classes")


def quality_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality flags over two readable images per class; only the sample is decoded.

    The sample holds at most two rows per class, so it is broadcast into the join that fetches
    the sampled files' bytes from the listing.
    """
    meta = image_metadata(spark, folder)
    sample = P.sample_per_class(meta, k=2)
    files = current_image_files(spark, folder).select("filepath", "content")
    picked = files.join(F.broadcast(sample.select("filepath")), "filepath")
    decoded = load_images(picked, keep=["filepath"], stored_stats=True)
    std = decoded.select(
        "filepath",
        F.when(
            F.col("stored_bands") > 1,
            F.sqrt(
                F.col("stored_sumsq") / F.col("stored_count")
                - F.pow(F.col("stored_sum") / F.col("stored_count"), 2)
            ),
        ).alias("pixel_std"),
    )
    return P.quality_report(sample.join(std, "filepath", "left"), min_side=SMALL_SIDE)



def approx_class_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct image files per class, without de-duplicating the listing first."""
    return P.approx_class_counts(labelled_images(spark, folder), rsd=APPROX_RSD)


def approx_unique_sizes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sizes and distinct byte contents of the readable manifest images."""
    m = image_manifest(spark, folder, with_header=True, with_digest=True)
    return P.approx_unique_sizes(probe_images(m, "header"), rsd=APPROX_RSD)


# DuckDB: copies by their bytes.
DUPLICATE_CONTENT_REPORT_SQL = f"""
WITH md AS (SELECT filepath, label FROM ({METADATA_SQL}) WHERE readable),
c AS (SELECT path AS filepath, arg_max(content, modification_time) AS content FROM image_files GROUP BY path),
m AS (SELECT filepath, label, content FROM md JOIN c USING (filepath)),
g AS (SELECT content, min(filepath) AS first_filepath, count(*)::BIGINT AS n_paths, count(DISTINCT label)::BIGINT AS n_labels FROM m GROUP BY content HAVING count(*) > 1)
SELECT filepath, label, first_filepath, n_paths, n_labels, n_labels > 1 AS in_other_class FROM m JOIN g USING (content)
"""


def duplicate_content_report(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-identical pictures under several paths, and whether their copies lie in different class folders."""
    digest = F.sha2("content", 256).alias("digest")
    files = probe_images(current_image_files(spark, folder).select("filepath", "label", "content"), "content")
    target = fresh_dir(spark, "picture_digests")
    files.filter("readable").select("filepath", "label", digest).write.parquet(target)
    return duplicate_report(spark.read.parquet(target))
