"""The dependency graph of all jobs over one set of landed tables.

:class:`Warehouse` reads the landed tables under a base directory and
exposes every job's result as a lazily built DataFrame. Results that many
jobs read (staged events, the wide event table, executions, unified and
plugin executions) are written once as Parquet tables to the folder that
``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

import datetime
import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.files import PARQUET_OPTIONS, materialize, new_folder
from cairn.sources.tables import read_table

DEFAULT_AS_OF = "2024-12-31"

_CACHE: dict = {}
_LOCK = threading.Lock()


class Warehouse:
    """Every job of the library composed over the tables under ``base_dir``.

    ``store`` is the folder of tables that outlive a run: staged events,
    contexts and executions grow there from run to run (see
    :mod:`cairn.plans.increments`), histories get new versions. Without one, a
    new folder is taken and everything is built in full. Staged events there
    hold raw addresses, so it needs the same protection as the landed tables."""

    def __init__(self, spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, store: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.as_of = as_of
        self.as_of_date = datetime.date.fromisoformat(as_of)
        self.store = store or new_folder(spark, "store")

    @classmethod
    def at(cls, spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> "Warehouse":
        """Shared instance per session, folder and date, so jobs run in one
        session reuse each other's results."""
        key = (id(spark), base_dir, as_of)
        with _LOCK:
            w = _CACHE.get(key)
            if w is None or w.spark is not spark:
                w = cls(spark, base_dir, as_of)
                _CACHE[key] = w
            return w

    @staticmethod
    def forget_all() -> None:
        """Drop the shared instances, so the next jobs rebuild from the landed tables."""
        with _LOCK:
            _CACHE.clear()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write a widely shared intermediate once, as a Parquet table in the
        shared folder, and read it from there: each later job scans only the
        columns and row groups it needs, and a lost executor re-reads files
        instead of recomputing the chain."""
        path = new_folder(self.spark, name)
        df.write.options(**PARQUET_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def stored(self, name: str) -> str:
        """Path of a table that outlives this run."""
        return f"{self.store.rstrip('/')}/{name}"

    # ---------------------------------------------------------------- staging
    @cached_property
    def replayed(self) -> DataFrame:
        from cairn.plans.staging import replay_dead_letters
        return replay_dead_letters(self.table("bad_events"))

    @cached_property
    def letters(self) -> DataFrame:
        """Replayed dead letters, parsed once for jobs that read them several times."""
        return self._keep(self.replayed, "letters")

    @cached_property
    def run(self):
        """This run over newly landed rows. Its tables count for later ones once it is finished."""
        from cairn.plans.increments import EventStore, next_run
        return next_run(EventStore(self.spark, self.stored("telemetry")), self.table("raw_events"), self.replayed)

    @cached_property
    def staged_events(self) -> DataFrame:
        """Staged events with the raw address kept (internal)."""
        return self.run.events

    @cached_property
    def quarantined(self) -> DataFrame:
        from cairn.plans.staging import quarantine_invalid
        return materialize(quarantine_invalid(self.table("raw_events"), self.table("bad_events")),
                           "quarantined_events", "table", self.stored("quarantined_events"))

    @cached_property
    def members_raw(self) -> DataFrame:
        from cairn.plans.staging import raw_upsert
        return materialize(raw_upsert(self.table("chat_members")), "chat_members", "table", self.stored("chat_members"))

    @cached_property
    def daily(self) -> DataFrame:
        from cairn.plans.staging import stage_daily_counts
        return stage_daily_counts(self.table("daily_counts"))

    @cached_property
    def cloud_runs(self) -> DataFrame:
        from cairn.plans.staging import stage_cloud_runs
        return stage_cloud_runs(self.table("cloud_runs"))

    @cached_property
    def cloud_schedules(self) -> DataFrame:
        from cairn.plans.staging import stage_cloud_schedules
        return stage_cloud_schedules(self.table("cloud_deployments"))

    @cached_property
    def code_items(self) -> DataFrame:
        from cairn.plans.staging import stage_code_items
        return stage_code_items(self.table("repo_items"))

    @cached_property
    def repositories(self) -> DataFrame:
        from cairn.plans.staging import stage_repositories
        return stage_repositories(self.table("repositories"))

    @cached_property
    def chat(self) -> DataFrame:
        from cairn.plans.staging import stage_chat
        return stage_chat(self.table("chat_messages"))

    @cached_property
    def chat_members(self) -> DataFrame:
        from cairn.plans.staging import stage_chat_members
        return stage_chat_members(self.table("chat_members"))

    # --------------------------------------------------------------- shredding
    @cached_property
    def wide_full(self) -> DataFrame:
        return self.run.wide

    @cached_property
    def contexts(self) -> DataFrame:
        return self.run.contexts

    @cached_property
    def executions(self) -> DataFrame:
        return self.run.executions

    @cached_property
    def opt_outs(self) -> DataFrame:
        from cairn.plans.events import opt_outs
        return opt_outs(self.wide_full)

    @cached_property
    def dictionary(self) -> DataFrame:
        from cairn.plans.catalog import hash_dictionary
        return self._keep(hash_dictionary(self.table("plugin_catalog")), "dictionary")

    @cached_property
    def catalog_history(self) -> DataFrame:
        """Stored history of the catalog; its open versions are the view current_plugin_catalog."""
        from cairn.plans.catalog import current_view, snapshot_plugin_catalog
        history = materialize(snapshot_plugin_catalog(self.table("plugin_catalog")), "plugin_catalog_history", "table",
                              self.stored("plugin_catalog_history"))
        materialize(current_view(history), "current_plugin_catalog")
        return history

    @cached_property
    def plugin_dim(self) -> DataFrame:
        from cairn.plans.events import plugin_dimension
        return self._keep(plugin_dimension(self.executions, self.dictionary), "plugin_dim")

    @cached_property
    def block_outcomes(self) -> DataFrame:
        from cairn.plans.events import block_outcomes
        return block_outcomes(self.executions)

    @cached_property
    def fallback_outcomes(self) -> DataFrame:
        from cairn.plans.events import fallback_plugin_outcomes
        return fallback_plugin_outcomes(self.executions, self.block_outcomes)

    # ---------------------------------------------------------------- blending
    @cached_property
    def cutover(self) -> DataFrame:
        from cairn.plans.executions import source_cutover
        return source_cutover(self.executions, self.wide_full, self.daily)

    @cached_property
    def blend(self) -> DataFrame:
        from cairn.plans.executions import blend_sources
        return self._keep(blend_sources(self.executions, self.wide_full, self.daily, self.cutover), "blend")

    @cached_property
    def structured(self) -> DataFrame:
        return self.blend.filter(F.col("is_structured"))

    @cached_property
    def command_arguments(self) -> DataFrame:
        from cairn.plans.commands import command_arguments
        return self._keep(command_arguments(self.structured), "command_arguments")

    @cached_property
    def command_chains(self) -> DataFrame:
        from cairn.plans.commands import command_chains
        return command_chains(self.command_arguments)

    @cached_property
    def command_dimension(self) -> DataFrame:
        from cairn.plans.commands import command_dimension
        return command_dimension(self.command_arguments)

    @cached_property
    def command_flags(self) -> DataFrame:
        from cairn.plans.commands import command_flags
        return command_flags(self.command_arguments)

    @cached_property
    def command_plugin_executions(self) -> DataFrame:
        from cairn.plans.commands import command_plugin_executions
        return command_plugin_executions(self.structured, self.table("plugin_catalog"), self.dictionary)

    @cached_property
    def unified(self) -> DataFrame:
        from cairn.plans.executions import rich_plugin_flags, unified_executions
        flags = rich_plugin_flags(self.executions, self.plugin_dim)
        return self._keep(unified_executions(self.blend, self.executions, flags, self.dictionary), "unified")

    @cached_property
    def plugin_execs(self) -> DataFrame:
        from cairn.plans.executions import plugin_executions
        return self._keep(plugin_executions(self.block_outcomes, self.fallback_outcomes,
                                            self.command_plugin_executions, self.plugin_dim, self.unified),
                          "plugin_execs")

    @cached_property
    def fingerprints(self) -> DataFrame:
        from cairn.plans.executions import run_fingerprints
        return run_fingerprints(self.unified, self.plugin_execs)

    @cached_property
    def ip_ranges(self) -> DataFrame:
        """Stored history of address ranges; its open versions are the view current_ip_ranges."""
        from cairn.plans.network import cloud_ip_ranges, current_ranges
        history = materialize(cloud_ip_ranges(self.table("ip_feed")), "ip_range_history", "table",
                              self.stored("ip_range_history"))
        materialize(current_ranges(history), "current_ip_ranges")
        return history

    @cached_property
    def ip_dim(self) -> DataFrame:
        from cairn.plans.network import ip_dimension
        return ip_dimension(self.staged_events, self.wide_full, self.ip_ranges)

    @cached_property
    def usage(self) -> DataFrame:
        from cairn.plans.executions import plugin_usage_fact
        return self._keep(plugin_usage_fact(self.plugin_execs, self.unified, self.fingerprints, self.ip_dim), "usage")

    @cached_property
    def project_orgs(self) -> DataFrame:
        from cairn.plans.network import project_organizations
        return project_organizations(self.wide_full, self.unified)

    # --------------------------------------------------------------- analytics
    @cached_property
    def profile(self) -> DataFrame:
        from cairn.plans.activity import project_profile
        return project_profile(self.unified, self.plugin_execs, self.executions)

    @cached_property
    def qualifying(self) -> DataFrame:
        from cairn.plans.activity import qualifying_activity
        return qualifying_activity(self.usage, self.profile)

    @cached_property
    def active_runs(self) -> DataFrame:
        from cairn.plans.activity import active_runs
        return self._keep(active_runs(self.qualifying, self.as_of), "active_runs")

    @cached_property
    def lifecycle(self) -> DataFrame:
        from cairn.plans.activity import activity_lifecycle
        return activity_lifecycle(self.active_runs)

    @cached_property
    def growth(self) -> DataFrame:
        from cairn.plans.activity import growth_accounting
        return growth_accounting(self.active_runs, self.as_of)

    @cached_property
    def growth_counts(self) -> DataFrame:
        from cairn.plans.activity import monthly_growth_counts
        return monthly_growth_counts(self.growth)

    @cached_property
    def rolling_active(self) -> DataFrame:
        from cairn.plans.activity import rolling_active_projects
        return rolling_active_projects(self.unified, self.fingerprints, self.as_of)

    @cached_property
    def approx_rolling_active(self) -> DataFrame:
        from cairn.plans.activity import approx_rolling_active_projects
        return approx_rolling_active_projects(self.unified, self.fingerprints, self.as_of)

    @cached_property
    def breadth(self) -> DataFrame:
        from cairn.plans.activity import adoption_breadth
        return adoption_breadth(self.qualifying, self.as_of)

    @cached_property
    def cohorts(self) -> DataFrame:
        from cairn.plans.activity import cohort_retention
        return cohort_retention(self.unified, self.profile)

    @cached_property
    def retention(self) -> DataFrame:
        from cairn.plans.activity import retention_matrix
        return retention_matrix(self.cohorts)

    @cached_property
    def project_dim(self) -> DataFrame:
        from cairn.plans.activity import project_dimension
        return project_dimension(self.profile, self.active_runs, self.ip_dim, self.unified, self.as_of)

    @cached_property
    def funnel(self) -> DataFrame:
        from cairn.plans.activity import compounding_funnel
        return compounding_funnel(self.project_dim, self.unified, self.plugin_execs, self.opt_outs,
                                  self.active_runs)

    @cached_property
    def segments(self) -> DataFrame:
        from cairn.plans.activity import monthly_segments
        return monthly_segments(self.growth, self.unified, self.active_runs, self.as_of)

    @cached_property
    def execution_fact(self) -> DataFrame:
        from cairn.plans.activity import execution_fact
        return execution_fact(self.unified, self.active_runs, self.segments, self.project_orgs, self.ip_dim,
                              self.as_of)

    @cached_property
    def usage_summary(self) -> DataFrame:
        from cairn.plans.activity import project_usage_summary
        return project_usage_summary(self.unified, self.as_of)

    @cached_property
    def usage_share(self) -> DataFrame:
        from cairn.plans.activity import monthly_usage_share
        return monthly_usage_share(self.unified)

    @cached_property
    def approx_projects_by_verb(self) -> DataFrame:
        from cairn.plans.activity import approx_monthly_projects_by_verb
        return approx_monthly_projects_by_verb(self.unified)

    @cached_property
    def kpis(self) -> DataFrame:
        from cairn.plans.activity import acquisition_kpis
        return acquisition_kpis(self.usage_summary, self.as_of)

    @cached_property
    def top_projects(self) -> DataFrame:
        from cairn.plans.activity import top_projects
        return top_projects(self.usage_summary)

    @cached_property
    def el_pairs(self) -> DataFrame:
        from cairn.plans.executions import extract_load_pairs
        return extract_load_pairs(self.usage)

    @cached_property
    def features(self) -> DataFrame:
        from cairn.plans.executions import feature_usage
        return feature_usage(self.unified, self.plugin_execs)

    # ---------------------------------------------------------------- metering
    @cached_property
    def schedule_frequency(self) -> DataFrame:
        from cairn.plans.metering import schedule_frequency
        return schedule_frequency(self.cloud_runs, self.cloud_schedules, self.as_of)

    @cached_property
    def metered(self) -> DataFrame:
        from cairn.plans.metering import meter_executions
        return meter_executions(self.cloud_runs, self.schedule_frequency, self.table("cloud_deployments"),
                                self.staged_events)

    @cached_property
    def balances(self) -> DataFrame:
        from cairn.plans.metering import account_balances
        return account_balances(self.table("cloud_tenants"), self.metered, self.cloud_schedules, self.cloud_runs)

    # --------------------------------------------------------------- community
    @cached_property
    def identities(self) -> DataFrame:
        from cairn.plans.community import resolve_identities
        return resolve_identities(self.code_items)

    @cached_property
    def contributions(self) -> DataFrame:
        from cairn.plans.community import contributions
        return contributions(self.code_items, self.repositories, self.identities)

    @cached_property
    def contribution_counts(self) -> DataFrame:
        from cairn.plans.community import contribution_counts
        return contribution_counts(self.contributions)

    @cached_property
    def connectors(self) -> DataFrame:
        from cairn.plans.community import connector_repositories
        return connector_repositories(self.repositories)

    @cached_property
    def ecosystem(self) -> DataFrame:
        from cairn.plans.community import ecosystem_contributions
        return ecosystem_contributions(self.code_items, self.connectors, self.table("plugin_catalog"))

    @cached_property
    def member_growth(self) -> DataFrame:
        from cairn.plans.community import member_growth
        return member_growth(self.chat_members, self.chat)

    def new_company_domains(self, since: str) -> DataFrame:
        from cairn.plans.community import new_company_domains
        return new_company_domains(self.chat_members, self.chat, since)

    # ---------------------------------------------------------------- publish
    @cached_property
    def repository_metrics(self) -> DataFrame:
        from cairn.plans.publish import repository_metrics
        return repository_metrics(self.connectors, self.usage, self.as_of)

    @cached_property
    def variant_metrics(self) -> DataFrame:
        from cairn.plans.publish import variant_metrics
        return variant_metrics(self.catalog_history, self.usage, self.project_dim, self.opt_outs, self.as_of)

    @cached_property
    def catalog_candidates(self) -> DataFrame:
        from cairn.plans.publish import catalog_candidates
        return catalog_candidates(self.connectors, self.repositories, self.table("plugin_catalog"), self.as_of)

    @cached_property
    def org_activity(self) -> DataFrame:
        from cairn.plans.publish import organization_activity
        return organization_activity(self.project_orgs, self.execution_fact, self.segments, self.usage, self.as_of)

    @cached_property
    def metrics_feed(self) -> DataFrame:
        from cairn.plans.publish import metrics_feed_export
        return metrics_feed_export(self.repository_metrics)

    @cached_property
    def digest(self) -> DataFrame:
        from cairn.plans.publish import activity_digest
        return activity_digest(self.code_items, self.connectors, self.as_of)

    def freshness(self) -> DataFrame:
        from cairn.plans.publish import freshness_audit
        from cairn.sources.tables import LOAD_TIME
        return freshness_audit({n: self.table(n) for n in LOAD_TIME}, LOAD_TIME)
