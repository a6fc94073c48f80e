"""Readers for landed files and writers for published outputs.

Readers turn files into DataFrames with declared schemas; writers publish a
result as a new version of a table or feed and never overwrite their input.
Versioned outputs live under ``<target>/v=<n>``; the newest complete version
is the current one, so a failed write leaves the previous version intact.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The full tab-separated tracker event layout: 131 positional text fields
# (the raw table keeps the subset named in RAW_EVENT_COLUMNS).
TSV_FIELDS = (
    "app_id platform etl_tstamp collector_tstamp dvce_created_tstamp event event_id txn_id name_tracker v_tracker "
    "v_collector v_etl user_id user_ipaddress user_fingerprint domain_userid domain_sessionidx network_userid "
    "geo_country geo_region geo_city geo_zipcode geo_latitude geo_longitude geo_region_name ip_isp ip_organization "
    "ip_domain ip_netspeed page_url page_title page_referrer page_urlscheme page_urlhost page_urlport page_urlpath "
    "page_urlquery page_urlfragment refr_urlscheme refr_urlhost refr_urlport refr_urlpath refr_urlquery "
    "refr_urlfragment refr_medium refr_source refr_term mkt_medium mkt_source mkt_term mkt_content mkt_campaign "
    "contexts se_category se_action se_label se_property se_value unstruct_event tr_orderid tr_affiliation "
    "tr_total tr_tax tr_shipping tr_city tr_state tr_country ti_orderid ti_sku ti_name ti_category ti_price "
    "ti_quantity pp_xoffset_min pp_xoffset_max pp_yoffset_min pp_yoffset_max useragent br_name br_family "
    "br_version br_type br_renderengine br_lang br_features_pdf br_features_flash br_features_java "
    "br_features_director br_features_quicktime br_features_realplayer br_features_windowsmedia br_features_gears "
    "br_features_silverlight br_cookies br_colordepth br_viewwidth br_viewheight os_name os_family "
    "os_manufacturer os_timezone dvce_type dvce_ismobile dvce_screenwidth dvce_screenheight doc_charset doc_width "
    "doc_height tr_currency tr_total_base tr_tax_base tr_shipping_base ti_currency ti_price_base base_currency "
    "geo_timezone mkt_clickid mkt_network etl_tags dvce_sent_tstamp refr_domain_userid refr_dvce_tstamp "
    "derived_contexts domain_sessionid derived_tstamp event_vendor event_name event_format event_version "
    "event_fingerprint true_tstamp"
).split()


def extract_since(df: DataFrame, cursor: str, start, lookback_days: int = 0) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``cursor`` is at or after ``start`` minus ``lookback_days``
    days (the filter is pushed to the scan), and a one-row DataFrame holding
    the next bookmark, the maximum cursor of the selected rows."""
    lower = F.lit(start).cast("timestamp_ntz") - F.make_dt_interval(F.lit(lookback_days))
    selected = df.filter(F.col(cursor) >= lower)
    bookmark = selected.agg(F.max(cursor).alias("bookmark"))
    return selected, bookmark


# --------------------------------------------------------------------- sinks

_VERSION = re.compile(r"^v=(\d+)$")


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder of this call alone, under the folder that all
    executors share (``spark.checkpoint.dir``). A session on one machine may
    leave that unset and gets a temporary folder."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if shared is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        shared = "file://" + tempfile.mkdtemp(prefix="cairn-")
        spark.sparkContext.setCheckpointDir(shared)
    return f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _numbers(target: str, pattern: str) -> list[int]:
    """Sorted version numbers of the folders under ``target`` that match, on any file system that Spark reads."""
    spark = SparkSession.active()
    found = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(target, pattern))
    files = found.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(found)
    paths = [f.getPath() for f in files or []]
    matches = [_VERSION.match((p.getParent() if p.getName() == "_SUCCESS" else p).getName()) for p in paths]
    return sorted(int(m.group(1)) for m in matches if m)


# Half the size of Spark's default or less, as events repeat the same hashes and schema names over and over.
PARQUET_OPTIONS = {"compression": "zstd"}


def list_versions(target: str) -> list[int]:
    """Committed versions of a versioned table (folders with ``_SUCCESS``)."""
    return _numbers(target, "v=*/_SUCCESS")


def current_version_path(target: str) -> str | None:
    versions = list_versions(target)
    return os.path.join(target, f"v={versions[-1]}") if versions else None


def read_current(spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The newest committed version of a versioned table, or None."""
    path = current_version_path(target)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_appended(spark: SparkSession, target: str, after: int = 0) -> DataFrame | None:
    """The rows of an append-only table, each version of which holds what one load added; only those of versions later
    than ``after`` if given. None if there is no such version."""
    versions = [v for v in list_versions(target) if v > after]
    return spark.read.parquet(*[os.path.join(target, f"v={v}") for v in versions]) if versions else None


def write_new_version(df: DataFrame, target: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the next version of ``target`` and return its path.
    Earlier versions, including the one ``df`` may have been read from, stay
    untouched. The number of a version whose writing failed isn't used again."""
    versions = _numbers(target, "v=*")
    nxt = (versions[-1] + 1) if versions else 1
    path = os.path.join(target, f"v={nxt}")
    df.write.mode("errorifexists").format(fmt).options(**PARQUET_OPTIONS if fmt == "parquet" else {}).save(path)
    return path


def materialize(df: DataFrame, name: str, mode: str = "view", path: str | None = None) -> DataFrame:
    """Publish a result as a temporary view, or as a fully rebuilt Parquet
    table written as a new version under ``path``."""
    if mode == "view":
        df.createOrReplaceTempView(name)
        return df
    if path is None:
        raise ValueError("a table needs a path")
    written = write_new_version(df, path)
    return df.sparkSession.read.parquet(written)


def keyed_feed_lines(df: DataFrame, key: str, order_desc: Sequence = ()) -> DataFrame:
    """One ``key: {json}`` line per key, the record being the other columns.
    A repeated key keeps its first row under ``order_desc``."""
    from cairn.operators.grouping import latest_per_key
    if order_desc:
        df = latest_per_key(df, [key], list(order_desc))
    record = F.to_json(F.struct(*[F.col(c) for c in df.columns if c != key]),
                       {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"})
    return df.select(F.col(key).alias("feed_key"), record.alias("record")).withColumn(
        "line", F.concat(F.col("feed_key"), F.lit(": "), F.col("record")))


def write_keyed_feed(lines: DataFrame, target: str) -> str:
    """Replace a keyed feed as a whole: the lines sorted by key are written as
    one new text version (range-partitioned sort, so no single task holds
    more than its share until the final part files are listed in order)."""
    ordered = lines.orderBy("feed_key").select("line")
    return write_new_version(ordered, target, fmt="text")


def write_vector_table(df: DataFrame, target: str) -> str:
    """Overwrite the vector index (text, metadata, embedding) by writing a new version."""
    return write_new_version(df, target)


def load_raw(batch: DataFrame, stored: DataFrame | None, keys: Sequence[str] | None,
             batched_at=None) -> DataFrame:
    """Apply one record batch to a raw table: stamp load metadata, then upsert
    on the declared keys (rows of other keys are kept), or append without keys."""
    stamped = batch
    if batched_at is not None and "_sdc_batched_at" not in batch.columns:
        stamped = batch.withColumn("_sdc_batched_at", F.lit(batched_at).cast("timestamp_ntz"))
    if stored is None:
        return stamped
    if not keys:
        return stored.unionByName(stamped, allowMissingColumns=True)
    kept = stored.join(stamped.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(stamped, allowMissingColumns=True)
