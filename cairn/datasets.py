"""One function per published dataset, each taking ``(spark, base_dir)``.

``base_dir`` is the folder holding the landed tables (one Parquet file or
folder per table). Dates that a dataset depends on default to
:data:`cairn.plans.warehouse.DEFAULT_AS_OF` and can be passed explicitly.
Every function returns a lazily evaluated DataFrame with the dataset's
published columns; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.plans.warehouse import DEFAULT_AS_OF, Warehouse
from cairn.sources.files import new_folder


def _w(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> Warehouse:
    return Warehouse.at(spark, base_dir, as_of)


# ------------------------------------------------------------------ staging

def stage_events(spark, base_dir):
    """Staged tracker events: valid rows plus replayed dead letters, one per event id."""
    from cairn.plans.staging import STAGED_EVENT_COLUMNS
    return _w(spark, base_dir).staged_events.select(*STAGED_EVENT_COLUMNS)


def replay_dead_letters(spark, base_dir):
    """Event rows rebuilt from dead-letter documents, with failure details."""
    from cairn.plans.staging import REPLAY_COLUMNS
    return _w(spark, base_dir).replayed.select(*REPLAY_COLUMNS)


def quarantine_invalid(spark, base_dir):
    """Landed rows that fail validation, with the reason."""
    return _w(spark, base_dir).quarantined


def stage_daily_counts(spark, base_dir):
    """Old-source daily command counts, latest load per key."""
    return _w(spark, base_dir).daily


def stage_cloud_runs(spark, base_dir):
    """Latest state of each finished cloud run."""
    return _w(spark, base_dir).cloud_runs


def stage_cloud_schedules(spark, base_dir):
    """Current schedules of each live cloud deployment."""
    return _w(spark, base_dir).cloud_schedules


def stage_code_items(spark, base_dir):
    """Latest version of every issue and change request of both code hosts."""
    return _w(spark, base_dir).code_items


def stage_repositories(spark, base_dir):
    """Latest record of each repository with its decoded README."""
    return _w(spark, base_dir).repositories


def stage_chat(spark, base_dir):
    """Chat messages and replies de-duplicated across both feeds."""
    return _w(spark, base_dir).chat


def stage_chat_members(spark, base_dir):
    """Latest record of each chat member, pseudonymised."""
    return _w(spark, base_dir).chat_members


def raw_upsert(spark, base_dir):
    """Final state of the member raw table after applying its load batches in order."""
    return _w(spark, base_dir).members_raw


def extract_since(spark, base_dir, start: str | None = "2024-10-01 00:00:00", lookback_days: int = 0,
                  bookmarks: str | None = None):
    """Code-host records changed since ``start`` minus the look-back.

    The newest change seen is written to the folder ``bookmarks``; with a
    ``start`` of None, the next run goes on from there."""
    from cairn.plans.jobs import extract_changes
    return extract_changes(_w(spark, base_dir).table("repo_items"), "updated_at", start, lookback_days,
                           bookmarks or new_folder(spark, "bookmarks"))


# ---------------------------------------------------------------- shredding

def explode_contexts(spark, base_dir):
    """One row per non-web-page context of each staged event."""
    return _w(spark, base_dir).contexts


def shred_contexts(spark, base_dir):
    """Typed context fields, one row per event."""
    from cairn.plans.events import SHRED_CONTEXT_COLUMNS
    return _w(spark, base_dir).wide_full.filter("has_contexts").select(*SHRED_CONTEXT_COLUMNS)


def shred_payloads(spark, base_dir):
    """Typed payload fields of rich events."""
    from cairn.plans.events import shred_payloads as sp
    return sp(_w(spark, base_dir).staged_events)


def wide_events(spark, base_dir):
    """All staged events in one wide table."""
    from cairn.plans.events import WIDE_COLUMNS
    return _w(spark, base_dir).wide_full.select(*WIDE_COLUMNS)


def sessionize_executions(spark, base_dir):
    """One row per rich execution."""
    from cairn.plans.events import EXECUTION_COLUMNS
    return _w(spark, base_dir).executions.select(*EXECUTION_COLUMNS)


def opt_outs(spark, base_dir):
    """Earliest opt-out of anonymous usage statistics per project."""
    return _w(spark, base_dir).opt_outs


def hash_dictionary(spark, base_dir):
    """SHA-256 hashes of public values by category."""
    return _w(spark, base_dir).dictionary


def plugin_dimension(spark, base_dir):
    """Distinct plugin definitions seen in execution blocks."""
    return _w(spark, base_dir).plugin_dim


def block_outcomes(spark, base_dir):
    """Runtime and outcome of each plugin of the first block of elt, run and invoke executions."""
    return _w(spark, base_dir).block_outcomes


def fallback_plugin_outcomes(spark, base_dir):
    """Exit-code outcomes of plugins the block rules do not cover."""
    return _w(spark, base_dir).fallback_outcomes.drop("plugin_type")


# ------------------------------------------------------------------ commands

def command_arguments(spark, base_dir):
    """Distinct structured commands with tokens, verb, environment and flags."""
    return _w(spark, base_dir).command_arguments


def command_chains(spark, base_dir):
    """Connectors, mappers and other plugins of each run command."""
    return _w(spark, base_dir).command_chains


def command_dimension(spark, base_dir):
    """Plugins, schedule and selection details of each structured command."""
    return _w(spark, base_dir).command_dimension


def command_flags(spark, base_dir):
    """Plugin-family and feature flags of each structured command."""
    return _w(spark, base_dir).command_flags


def command_plugin_executions(spark, base_dir):
    """One row per structured execution and plugin in its command."""
    return _w(spark, base_dir).command_plugin_executions


# ---------------------------------------------------------------- executions

def source_cutover(spark, base_dir):
    """First week the rich tracker's volume reaches the daily source's, per project."""
    return _w(spark, base_dir).cutover


def blend_sources(spark, base_dir):
    """Executions of all three sources, each project switched at its cut-over."""
    return _w(spark, base_dir).blend


def unified_executions(spark, base_dir):
    """All kept executions in one schema."""
    from cairn.plans.executions import UNIFIED_COLUMNS
    return _w(spark, base_dir).unified.select(*UNIFIED_COLUMNS)


def plugin_executions(spark, base_dir):
    """Every plugin run of every kept execution, with its completion status."""
    from cairn.plans.executions import PLUGIN_EXEC_COLUMNS
    return _w(spark, base_dir).plugin_execs.select(*PLUGIN_EXEC_COLUMNS)


def run_fingerprints(spark, base_dir):
    """Fingerprint and runtime bin of each elt and run execution."""
    return _w(spark, base_dir).fingerprints


def plugin_usage_fact(spark, base_dir):
    """Plugin executions with command, project, address and fingerprint attributes."""
    from cairn.plans.executions import USAGE_COLUMNS
    return _w(spark, base_dir).usage.select(*USAGE_COLUMNS)


def extract_load_pairs(spark, base_dir):
    """Adjacent extractor and loader runs paired per execution."""
    return _w(spark, base_dir).el_pairs


def feature_usage(spark, base_dir):
    """One row per execution and product feature used."""
    return _w(spark, base_dir).features


# ------------------------------------------------------------------- network

def cloud_ip_ranges(spark, base_dir):
    """Version history of provider address ranges."""
    return _w(spark, base_dir).ip_ranges


def ip_dimension(spark, base_dir):
    """Cloud attribution of every event address hash."""
    return _w(spark, base_dir).ip_dim


def project_organizations(spark, base_dir):
    """Projects mapped to one organisation by their addresses."""
    return _w(spark, base_dir).project_orgs


# ----------------------------------------------------------------- analytics

def project_profile(spark, base_dir):
    """Per-project lifespan, totals, plugin counts, versions and flags."""
    return _w(spark, base_dir).profile


def project_dimension(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Project profile with activity dates and the ephemeral flag."""
    cols = ["project_id", "first_event_at", "last_event_at", "lifespan_mins", "events_total", "exec_events",
            "first_active_date", "last_active_date", "is_active_as_of", "is_ephemeral", "is_churned",
            "project_id_source", "is_ci_only"]
    return _w(spark, base_dir, as_of).project_dim.select(*cols)


def qualifying_activity(spark, base_dir):
    """Distinct project activity days by plugin category."""
    return _w(spark, base_dir).qualifying


def activity_lifecycle(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Daily active state per project with added, reactivated and last-active flags."""
    return _w(spark, base_dir, as_of).lifecycle


def growth_accounting(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Monthly growth status of each project."""
    return _w(spark, base_dir, as_of).growth


def monthly_growth_counts(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Projects added, reactivated, churned and unchanged per month."""
    return _w(spark, base_dir, as_of).growth_counts


def rolling_active_projects(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """29-day rolling active and pipeline-active projects for two years."""
    return _w(spark, base_dir, as_of).rolling_active


def approx_rolling_active_projects(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Sketch-based estimate of the 29-day rolling active projects."""
    return _w(spark, base_dir, as_of).approx_rolling_active


def adoption_breadth(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Plugin categories per active project over 7, 14 and 28 days."""
    return _w(spark, base_dir, as_of).breadth


def cohort_retention(spark, base_dir):
    """First-month cohorts by activity month with month-0 values."""
    return _w(spark, base_dir).cohorts


def retention_matrix(spark, base_dir):
    """Cohort by months-since ratios to month zero."""
    return _w(spark, base_dir).retention


def compounding_funnel(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Weekly cohort funnel over 22 ordered predicates."""
    return _w(spark, base_dir, as_of).funnel


def monthly_segments(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Monthly pipeline segment and runtime band of active projects."""
    return _w(spark, base_dir, as_of).segments


def execution_fact(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Executions with activity, segment, organisation and address attributes."""
    return _w(spark, base_dir, as_of).execution_fact


def project_usage_summary(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Per-project totals by plugin family and feature, churn flags."""
    return _w(spark, base_dir, as_of).usage_summary


def monthly_usage_share(spark, base_dir):
    """Monthly share of projects using each plugin family or feature."""
    return _w(spark, base_dir).usage_share


def approx_monthly_projects_by_verb(spark, base_dir):
    """Approximate distinct projects and exact executions per month and verb."""
    return _w(spark, base_dir).approx_projects_by_verb


def acquisition_kpis(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Headline new, existing, retained and churned project counts."""
    return _w(spark, base_dir, as_of).kpis


def top_projects(spark, base_dir, as_of: str = DEFAULT_AS_OF, k: int = 10_000):
    """Top active and churned projects by event volume."""
    from cairn.plans.activity import top_projects as top
    return top(_w(spark, base_dir, as_of).usage_summary, k)


# ------------------------------------------------------------------ metering

def schedule_frequency(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Daily runs per cloud schedule with a three-day average."""
    return _w(spark, base_dir, as_of).schedule_frequency


def meter_executions(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Credits consumed by each billable cloud run."""
    return _w(spark, base_dir, as_of).metered


def account_balances(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Credits, usage, balance and schedule health per organisation."""
    return _w(spark, base_dir, as_of).balances


# ----------------------------------------------------------------- community

def resolve_identities(spark, base_dir):
    """Code-host authors matched across both platforms."""
    return _w(spark, base_dir).identities


def contributions(spark, base_dir):
    """Public, non-bot issues and change requests."""
    return _w(spark, base_dir).contributions


def contribution_counts(spark, base_dir):
    """Daily non-team contribution counts per repository and type."""
    return _w(spark, base_dir).contribution_counts


def connector_repositories(spark, base_dir):
    """Connector repositories of both hosts."""
    return _w(spark, base_dir).connectors


def ecosystem_contributions(spark, base_dir):
    """Contributions to connector repositories with catalog flags."""
    return _w(spark, base_dir).ecosystem


def member_growth(spark, base_dir):
    """Daily new chat members and their running total."""
    return _w(spark, base_dir).member_growth


def new_company_domains(spark, base_dir, since: str = "2024-01-01"):
    """First join per company mail domain since a date."""
    return _w(spark, base_dir).new_company_domains(since)


# ------------------------------------------------------------------- publish

def repository_metrics(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Connector repository statistics with three-month usage."""
    return _w(spark, base_dir, as_of).repository_metrics


def variant_metrics(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Three-month usage per catalog variant, by name and by variant."""
    return _w(spark, base_dir, as_of).variant_metrics


def catalog_candidates(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Connector repositories worth adding to the catalog."""
    return _w(spark, base_dir, as_of).catalog_candidates


def snapshot_plugin_catalog(spark, base_dir):
    """Type-2 history of the plugin catalog."""
    return _w(spark, base_dir).catalog_history


def freshness_audit(spark, base_dir):
    """Newest load time and row count of every input table."""
    return _w(spark, base_dir).freshness()


def organization_activity(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Per-organisation activity for the company feed."""
    return _w(spark, base_dir, as_of).org_activity


def company_feed_upsert(spark, base_dir, as_of: str = DEFAULT_AS_OF, feed: str | None = None):
    """Organisation activity upserted by domain into the company feed stored at ``feed``."""
    from cairn.plans.jobs import publish_org_activity as job
    return job(_w(spark, base_dir, as_of), feed or new_folder(spark, "company-feed"))


def metrics_feed_export(spark, base_dir, as_of: str = DEFAULT_AS_OF, feed: str | None = None):
    """Keyed metrics feed lines, one per repository URL, in key order; they replace the feed stored at ``feed``."""
    from cairn.sources.files import write_keyed_feed
    lines = _w(spark, base_dir, as_of).metrics_feed
    write_keyed_feed(lines, feed or new_folder(spark, "metrics-feed"))
    return lines


def activity_digest(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Chat digest rows of recent code-host activity."""
    return _w(spark, base_dir, as_of).digest


# ------------------------------------------------------------------- quality

def check_staged_events(spark, base_dir):
    """Column and key checks on staged events."""
    from cairn.plans.quality import check_staged_events as chk
    from cairn.plans.staging import STAGED_EVENT_COLUMNS
    return chk(stage_events(spark, base_dir), STAGED_EVENT_COLUMNS)


def check_accepted_values(spark, base_dir, cutoff: str | None = "2024-06-30"):
    """Event states, block states and context versions outside the accepted sets."""
    from cairn.plans.events import shred_payloads as sp
    from cairn.plans.quality import check_accepted_values as chk
    w = _w(spark, base_dir)
    return chk(sp(w.staged_events), w.contexts, cutoff=cutoff)


def check_row_rules(spark, base_dir):
    """Fixed-length dates, ordered run times and positive weights."""
    from cairn.plans.quality import check_row_rules as chk
    w = _w(spark, base_dir)
    return chk(w.table("daily_counts"), w.cloud_runs, w.daily)


def check_coverage(spark, base_dir):
    """Upstream keys lost along the telemetry chain."""
    from cairn.plans.quality import check_coverage as chk
    w = _w(spark, base_dir)
    return chk(w.staged_events, w.contexts, w.executions, w.unified, w.blend, w.cutover)


def check_totals(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Totals that must agree across layers."""
    from cairn.plans.quality import check_totals as chk
    w = _w(spark, base_dir, as_of)
    return chk(w.blend, w.unified, w.command_arguments, w.metered, w.balances)


def check_drift(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Structured volume against an independent estimate."""
    from cairn.plans.quality import check_drift as chk
    w = _w(spark, base_dir, as_of)
    return chk(w.unified, w.daily, w.wide_full, as_of)


def check_table_shape(spark, base_dir, as_of: str = DEFAULT_AS_OF, min_rows: int = 1):
    """Row count, column set and column types of the published metrics tables."""
    from cairn.plans.publish import REPOSITORY_METRICS_DDL, VARIANT_METRICS_DDL
    from cairn.plans.quality import check_table_shape as chk
    w = _w(spark, base_dir, as_of)
    return (chk(w.repository_metrics, "repository_metrics", REPOSITORY_METRICS_DDL, min_rows)
            .unionByName(chk(w.variant_metrics, "variant_metrics", VARIANT_METRICS_DDL, min_rows)))


# ----------------------------------------------------------------- documents

def extract_page_text(spark, base_dir, selector: str = "article"):
    """Web pages turned into text documents."""
    from cairn.plans.documents import extract_page_text as ex
    return ex(_w(spark, base_dir).table("pages"), selector)


def clean_documents(spark, base_dir):
    """Documents with white space collapsed and trimmed."""
    from cairn.plans.documents import clean_documents as clean
    return clean(_w(spark, base_dir).table("documents"))


def embed_documents(spark, base_dir, load_encoder=None):
    """Cleaned documents with an embedding vector, made by the caller's encoder if there is one."""
    from cairn.plans.documents import clean_documents as clean
    from cairn.plans.documents import embed_documents as embed
    return embed(clean(_w(spark, base_dir).table("documents")), load_encoder=load_encoder)


# ------------------------------------------------------ streams and scheduled jobs

def ingest_event_stream(spark, base_dir, root: str | None = None):
    """Run the landing stream until caught up and return every landed tracker
    row with its ingest status."""
    from cairn.streaming.events import ingest_event_stream as ingest
    from cairn.streaming.events import landed_events
    root = root or new_folder(spark, "ingest")
    for q in ingest(spark, base_dir, root):
        q.awaitTermination()
    return landed_events(spark, root)


def stream_stage_events(spark, base_dir, root: str | None = None):
    """Run the staging stream until caught up and return the staged table."""
    from cairn.streaming.events import staged_table
    from cairn.streaming.events import stream_stage_events as stage
    root = root or new_folder(spark, "stream-staging")
    stage(spark, base_dir, root).awaitTermination()
    return staged_table(spark, root)


def load_telemetry_increments(spark, base_dir, store: str | None = None):
    """Events, contexts and executions loaded one calendar quarter of arrivals at a time into the folder ``store``;
    returns the ledger of the runs."""
    from cairn.plans.increments import load_telemetry_increments as load
    w = _w(spark, base_dir)
    return load(w.table("raw_events"), w.letters, store or new_folder(spark, "telemetry"))


def publish_org_activity(spark, base_dir, as_of: str = DEFAULT_AS_OF, feed: str | None = None):
    """Rebuild organisation activity and upsert it into the stored company
    feed, written as a new feed version; returns the new feed."""
    from cairn.plans.jobs import publish_org_activity as job
    return job(Warehouse(spark, base_dir, as_of), feed or new_folder(spark, "company-feed"))


def publish_hub_metrics(spark, base_dir, as_of: str = DEFAULT_AS_OF, target: str | None = None):
    """Rebuild the metrics, gate them with data checks and replace the keyed
    metrics feed; returns the exported lines."""
    from cairn.plans.jobs import publish_hub_metrics as job
    return job(Warehouse(spark, base_dir, as_of), target or new_folder(spark, "hub-metrics"))


def refresh_telemetry_marts(spark, base_dir, as_of: str = DEFAULT_AS_OF, target: str | None = None,
                            store: str | None = None):
    """Rebuild every telemetry mart in dependency order and run the data
    checks; returns one row per mart with its row count and check status.
    With a ``store`` of earlier runs, only new events are staged and only the
    executions that they touch are computed again."""
    from cairn.plans.jobs import refresh_telemetry_marts as job
    return job(Warehouse(spark, base_dir, as_of, store), target or new_folder(spark, "marts"))


def reload_vector_index(spark, base_dir, target: str | None = None, load_encoder=None):
    """Pages to documents, cleaned and embedded, written as a new version of
    the vector index; returns the index rows."""
    from cairn.plans.jobs import reload_vector_index as job
    return job(_w(spark, base_dir), target or new_folder(spark, "vector-index"), load_encoder)


def calendar(spark, base_dir):
    """Day calendar with week, month, quarter and fiscal attributes."""
    from cairn.plans.calendar import calendar as days
    return days(_w(spark, base_dir).table("raw_events"))


def project_command_counts(spark, base_dir):
    """How often each project ran each command, in all and successfully."""
    from cairn.plans.activity import project_command_counts as counts
    return counts(_w(spark, base_dir).unified)


def api_requests(spark, base_dir):
    """One row per gateway request, put together from its log lines."""
    from cairn.plans.network import api_requests as requests
    return requests(_w(spark, base_dir).table("gateway_logs"))


def execution_origins(spark, base_dir):
    """Cloud provider, region and service behind each execution's address at the time it ran."""
    from cairn.plans.network import execution_origins as origins
    w = _w(spark, base_dir)
    return origins(w.executions, w.staged_events, w.ip_ranges)


def repository_backlog(spark, base_dir):
    """Items opened, ended and still open per repository and month, with the age of the oldest."""
    from cairn.plans.community import repository_backlog as backlog
    return backlog(_w(spark, base_dir).code_items)


def dead_letter_report(spark, base_dir):
    """Rejected events per week, schema and error, and how many were or can be recovered."""
    from cairn.plans.quality import dead_letter_report as report
    w = _w(spark, base_dir)
    return report(w.table("bad_events"), w.letters, w.table("raw_events"))


def version_adoption(spark, base_dir):
    """Weekly use of each tool version and the share of projects that had moved to it."""
    from cairn.plans.product import version_adoption as adoption
    return adoption(_w(spark, base_dir).executions)


def execution_options(spark, base_dir):
    """Command-line options of each rich execution as one map."""
    from cairn.plans.product import execution_options as options
    return options(_w(spark, base_dir).wide_full)


def error_groups(spark, base_dir):
    """Failed executions grouped by error, to rank bugs."""
    from cairn.plans.product import error_groups as groups
    return groups(_w(spark, base_dir).executions)


def land_code_items(spark, base_dir, select=None, folder: str | None = None, target: str | None = None):
    """Code-host records passed through compressed record files in ``folder`` into the table at ``target``, with the fields
    that the patterns ``select`` name."""
    from cairn.sources.landing import DEFAULT_SELECTION
    from cairn.sources.landing import land_code_items as land
    return land(_w(spark, base_dir).table("repo_items"), folder or new_folder(spark, "code-records"),
                target or new_folder(spark, "landed-code"), select or DEFAULT_SELECTION)


def erase_projects(spark, base_dir, projects: list[str] | None = None, target: str | None = None):
    """Landed tables written anew under ``target`` without every trace of some projects, by default all that opted out;
    returns what was removed."""
    from cairn.plans.privacy import erase_projects as erase
    w = _w(spark, base_dir)
    ids = w.opt_outs if projects is None else spark.createDataFrame([(p,) for p in projects], "project_id string")
    tables = {name: w.table(name) for name in ("raw_events", "bad_events", "daily_counts", "gateway_logs")}
    return erase(tables, ids, target or new_folder(spark, "erased"))


def catalog_conversion(spark, base_dir):
    """Projects that look a plugin up in the public catalog and go on to run it, per plugin."""
    from cairn.plans.product import catalog_conversion as conversion
    w = _w(spark, base_dir)
    return conversion(w.table("gateway_logs"), w.usage)


def plugin_affinity(spark, base_dir):
    """Which catalog plugins the same projects use."""
    from cairn.plans.product import plugin_affinity as affinity
    w = _w(spark, base_dir)
    return affinity(w.usage, w.table("plugin_catalog"))
