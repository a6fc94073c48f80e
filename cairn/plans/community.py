"""Community analytics: identities, contributions, connector repositories
and chat membership."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.functions.columns import md5_key, month_start
from cairn.operators.relational import union_sources

# Personal mail domains that do not identify a company.
DEFAULT_PERSONAL_DOMAINS = ("mailbox.example", "post.example", "inbox.example")
DEFAULT_JOIN_DATE = "2023-01-01"
TEAM_SCHEMA = "platform string, user_id bigint, start_date date, end_date date"
MANUAL_PAIRS_SCHEMA = "github_user_id bigint, gitlab_user_id bigint"


def _empty(spark, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def resolve_identities(items: DataFrame, manual: DataFrame | None = None) -> DataFrame:
    """Match authors across the two hosts by lower-cased login, add manual
    pairs for authors still unmatched, and key each pair or lone author."""
    authors = (items.filter(F.col("author_id").isNotNull())
               .select("platform", "author_id", "author_login").distinct())
    gh = authors.filter(F.col("platform") == "github").select(
        F.col("author_id").alias("github_user_id"), F.col("author_login").alias("github_login"))
    gl = authors.filter(F.col("platform") == "gitlab").select(
        F.col("author_id").alias("gitlab_user_id"), F.col("author_login").alias("gitlab_login"))
    pairs = gh.join(gl, F.lower(gh["github_login"]) == F.lower(gl["gitlab_login"])).withColumn(
        "is_manual", F.lit(False))
    lone_gh = gh.join(pairs.select("github_user_id"), "github_user_id", "left_anti")
    lone_gl = gl.join(pairs.select("gitlab_user_id"), "gitlab_user_id", "left_anti")
    if manual is not None:
        m = (manual.select("github_user_id", "gitlab_user_id")
             .join(lone_gh, "github_user_id").join(lone_gl, "gitlab_user_id")
             .select("github_user_id", "github_login", "gitlab_user_id", "gitlab_login",
                     F.lit(True).alias("is_manual")))
        pairs = pairs.unionByName(m)
        lone_gh = lone_gh.join(m.select("github_user_id"), "github_user_id", "left_anti")
        lone_gl = lone_gl.join(m.select("gitlab_user_id"), "gitlab_user_id", "left_anti")
    rows = (pairs.unionByName(lone_gh.withColumn("is_manual", F.lit(False)), allowMissingColumns=True)
            .unionByName(lone_gl.withColumn("is_manual", F.lit(False)), allowMissingColumns=True))
    return rows.select(md5_key("github_user_id", "gitlab_user_id").alias("person_key"), "github_user_id",
                       "github_login", "gitlab_user_id", "gitlab_login", "is_manual")


def _person_keys(identities: DataFrame) -> DataFrame:
    return (identities.select(F.lit("github").alias("platform"), F.col("github_user_id").alias("author_id"),
                              "person_key")
            .unionByName(identities.select(F.lit("gitlab").alias("platform"),
                                           F.col("gitlab_user_id").alias("author_id"), "person_key"))
            .filter(F.col("author_id").isNotNull())
            .groupBy("platform", "author_id").agg(F.min("person_key").alias("person_key")))


def _team_flag(df: DataFrame, team: DataFrame | None, check_end: bool) -> DataFrame:
    if team is None:
        return df.withColumn("is_team", F.lit(False))
    created = F.col("created_at").cast("date")
    t = team.select("platform", F.col("user_id").alias("author_id"), "start_date", "end_date")
    j = df.join(t, ["platform", "author_id"], "left")
    ok = F.col("start_date").isNotNull() & (F.col("start_date") <= created)
    if check_end:
        ok = ok & (F.col("end_date").isNull() | (created <= F.col("end_date")))
    keys = [c for c in df.columns]
    return j.groupBy(*keys).agg(F.coalesce(F.bool_or(ok), F.lit(False)).alias("is_team"))


def contributions(items: DataFrame, repos: DataFrame, identities: DataFrame,
                  team: DataFrame | None = None) -> DataFrame:
    """Non-bot issues and change requests with completion and team flags, of repositories that are public or not in
    ``repos`` at all; one that is there without a visibility isn't known to be public."""
    vis = repos.select("platform", F.col("full_name").alias("_full"), "visibility").groupBy("platform", "_full").agg(
        F.max("visibility").alias("visibility"), F.lit(True).alias("_known"))
    c = (items.filter(~F.col("is_bot") & F.col("author_id").isNotNull())
         .withColumn("_full", F.concat_ws("/", "org", "repo"))
         .join(vis, ["platform", "_full"], "left")
         .filter(F.col("_known").isNull() | (F.col("visibility") == "public")))
    c = c.join(_person_keys(identities), ["platform", "author_id"], "left")
    done = F.when(F.col("item_type") == "issue", F.col("state") == "closed").otherwise(F.col("state") == "merged")
    c = c.select("platform", "item_id", "item_type", "org", "repo", "html_url", "author_id", "author_login",
                 "person_key", "state", "created_at", "closed_at", "merged_at", "comments",
                 F.coalesce(done, F.lit(False)).alias("is_completed"))
    return _team_flag(c, team, check_end=True)


def contribution_counts(contribs: DataFrame) -> DataFrame:
    """Daily non-team contributions, authors and comments per repository and type."""
    c = contribs.filter(~F.col("is_team"))
    return c.groupBy("platform", "org", "repo", "item_type", F.col("created_at").cast("date").alias("created_date")).agg(
        F.count_distinct("item_id").alias("contributions"), F.count_distinct("author_id").alias("authors"),
        F.coalesce(F.sum("comments"), F.lit(0)).cast("long").alias("comments"),
        F.count_distinct(F.when(F.col("is_completed"), F.col("item_id"))).alias("completed"))


def repository_backlog(items: DataFrame) -> DataFrame:
    """Per repository and month: items opened, ended and still open, and the age of the oldest open one.

    Items are reduced to one row per repository and day of creation first. Of these only days matter whose items stay open
    longer than those of every earlier day; each of them is the oldest for one stretch of months, so a busy repository
    takes no more rows than months have passed."""
    keys = ["platform", "org", "repo"]
    ended_at = F.when(F.coalesce(F.col("state") != "open", F.lit(False)),
                      F.greatest("created_at", F.coalesce("merged_at", "closed_at", "updated_at")))
    days = items.groupBy(*keys, F.col("created_at").cast("date").alias("created"), month_start(ended_at).alias("end_month")).agg(
        F.count(F.lit(1)).alias("n"))
    newest = days.agg(F.greatest(F.max("end_month"), F.max(F.trunc("created", "month")))).scalar()
    after = F.add_months(newest, 1)

    opened = days.select(*keys, F.trunc("created", "month").alias("month_start"), F.col("n").alias("opened"))
    ended = days.filter(F.col("end_month").isNotNull()).select(*keys, F.col("end_month").alias("month_start"), F.col("n").alias("ended"))
    first = days.groupBy(*keys).agg(F.trunc(F.min("created"), "month").alias("first"))
    spine = first.select(*keys, F.explode(F.sequence("first", newest, F.expr("INTERVAL 1 MONTH"))).alias("month_start"))

    until = days.groupBy(*keys, "created").agg(F.max(F.coalesce("end_month", after)).alias("until"))
    earlier = F.max("until").over(Window.partitionBy(*keys).orderBy("created").rowsBetween(Window.unboundedPreceding, -1))
    stretch = until.withColumn("since", F.greatest(F.trunc("created", "month"), earlier)).filter(F.col("since") < F.col("until"))
    oldest = stretch.select(*keys, "created", F.explode(
        F.sequence("since", F.add_months("until", -1), F.expr("INTERVAL 1 MONTH"))).alias("month_start"))

    parts = union_sources({"opened": opened, "ended": ended, "oldest": oldest, "month": spine})
    monthly = parts.groupBy(*keys, "month_start").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("opened", "ended")], F.min("created").alias("oldest"))
    so_far = Window.partitionBy(*keys).orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(*keys, "month_start", "opened", "ended",
                          F.sum(F.col("opened") - F.col("ended")).over(so_far).alias("open_items"),
                          F.date_diff(F.last_day("month_start"), "oldest").cast("long").alias("oldest_open_days"))


def connector_repositories(repos: DataFrame) -> DataFrame:
    """Connector repositories of both hosts, typed by name."""
    ctype = F.when(F.col("name").like("tap-%"), "extractor").when(F.col("name").like("target-%"), "loader")
    return repos.withColumn("connector_type", ctype).filter(F.col("connector_type").isNotNull()).select(
        "platform", F.col("id").alias("repo_id"), "full_name", "name", "connector_type",
        F.col("html_url").alias("repo_url"), F.col("stargazers_count").alias("stars"),
        F.col("forks_count").alias("forks"), F.col("open_issues_count").alias("open_issues"),
        F.col("fork").alias("is_fork"), F.col("archived").alias("is_archived"), "created_at", "pushed_at")


def normalize_repo_url(c):
    return F.regexp_replace(F.lower(c), r"(/|\.git)$", "")


def catalog_listing(catalog: DataFrame) -> DataFrame:
    """Normalised catalog repository URLs with their default flag (any load)."""
    return (catalog.filter(F.col("repo").isNotNull())
            .groupBy(normalize_repo_url(F.col("repo")).alias("_url"))
            .agg(F.coalesce(F.bool_or("is_default"), F.lit(False)).alias("is_default")))


def ecosystem_contributions(items: DataFrame, connectors: DataFrame, catalog: DataFrame,
                            team: DataFrame | None = None) -> DataFrame:
    """Contributions to connector repositories with catalog flags."""
    conn = connectors.select("platform", "full_name", "connector_type",
                             normalize_repo_url(F.col("repo_url")).alias("_url"))
    # A repository that was deleted and made anew has two ids but one name.
    conn = conn.groupBy("platform", "full_name").agg(F.min("connector_type").alias("connector_type"), F.min("_url").alias("_url"))
    listed = catalog_listing(catalog)
    c = (items.filter(~F.col("is_bot")).withColumn("full_name", F.concat_ws("/", "org", "repo"))
         .join(conn, ["platform", "full_name"]).join(listed, "_url", "left"))
    c = c.select("platform", "item_id", "item_type", "full_name", "connector_type", "author_id", "created_at",
                 "state", F.col("is_default").isNotNull().alias("is_catalog_listed"),
                 F.coalesce("is_default", F.lit(False)).alias("is_default"))
    return _team_flag(c, team, check_end=False)


def join_times(chat: DataFrame) -> DataFrame:
    """Earliest join notice per member id: bot messages holding ``(<@ID>)``."""
    notices = chat.filter(F.col("is_bot") & F.col("text").contains("(<@"))
    ids = notices.select(F.explode(F.regexp_extract_all("text", F.lit(r"\(<@([A-Za-z0-9]+)>\)"), 1)).alias("member_id"),
                         "message_at")
    return ids.groupBy("member_id").agg(F.min("message_at").alias("joined_at"))


def member_growth(members: DataFrame, chat: DataFrame, default_date: str = DEFAULT_JOIN_DATE) -> DataFrame:
    """Daily new live human members and their running total."""
    live = members.filter(~F.coalesce("is_deleted", F.lit(False)) & ~F.coalesce("is_bot", F.lit(False)))
    j = live.join(join_times(chat), "member_id", "left")
    day = F.coalesce(F.col("joined_at").cast("date"), F.lit(default_date).cast("date"))
    daily = j.groupBy(day.alias("date_day")).agg(F.count(F.lit(1)).alias("new_members"))
    # One row per day: the running total window stays small.
    w = Window.orderBy("date_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("date_day", F.col("new_members").cast("long"),
                        F.sum("new_members").over(w).cast("long").alias("total_members"))


def new_company_domains(members: DataFrame, chat: DataFrame, since: str,
                        ignore: Sequence[str] = DEFAULT_PERSONAL_DOMAINS) -> DataFrame:
    """First join per company mail domain since a date; a domain with any
    undated member is excluded."""
    dom = F.lower(F.trim(F.col("email_domain")))
    m = (members.withColumn("email_domain", dom)
         .filter(F.col("email_domain").isNotNull() & ~F.col("email_domain").isin(*[d.lower() for d in ignore])))
    j = m.join(join_times(chat), "member_id", "left")
    g = j.groupBy("email_domain").agg(F.min("joined_at").alias("first_joined_at"),
                                      F.count_if(F.col("joined_at").isNull()).alias("_undated"),
                                      F.count_distinct("member_id").alias("members"))
    return g.filter((F.col("_undated") == 0) & (F.col("first_joined_at") >= F.lit(since).cast("timestamp_ntz"))) \
        .select("email_domain", "first_joined_at", F.col("members").cast("long"))
