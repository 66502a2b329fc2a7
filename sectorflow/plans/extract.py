"""Sector catalog and member lists extracted from stored web pages.

Pages arrive as rows of a table.  Each page is parsed once on the executors
(see :mod:`sectorflow.functions.html`); the links of the chosen containers
come back as arrays and the rest is Spark: exploding links, cutting member
tables into five-link records, and the paging rule, which needs every page of
a sector and is therefore an aggregate keyed by sector over one small row per
page, joined back.

Bad pages and links do not fail a run: they go to :func:`page_rejects`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.functions.columns import (
    SECTOR_TYPE_LABELS, clean_code, is_bk_code, is_stock_code, strip)
from sectorflow.functions.html import page_links
from sectorflow.operators.membership import latest_snapshot_rows, member_rows, sector_snapshots
from sectorflow.session import ensure_checkpoint_dir
from sectorflow.sources.raw import Tables
from sectorflow.sources.store import current_location, keyed_append, replace_table

# Prefix of a sector's detail page; the code and ".html" follow.
DETAIL_URL_PREFIX = "https://data.market-site.example/bkzj/"
KINDS = ["industry", "concept", "region"]
MENU_URL_SUFFIX = "/center/"
LIST_URL_SUFFIX = "/hangye.html"
MEMBER_TABLE = [("div", "id", "dataview"), ("tbody", None, None)]
INDUSTRY_LIST = [("div", "class", "hot-hy-list")]


def menu_container(kind: str) -> list[tuple[str, str, str]]:
    return [("li", "class", f"sub-items menu-{kind}_board-wrapper")]


def detail_url(code: F.Column, prefix: str = DETAIL_URL_PREFIX) -> F.Column:
    return F.concat(F.lit(prefix), code, F.lit(".html"))


# --- generic link listing ---------------------------------------------------------------

def extract_links(pages: DataFrame, tag: str = "div", attr: str = "id",
                  value: str = "dataview") -> DataFrame:
    """Every link inside the first matching container of each page, in document order."""
    parsed = pages.select("page_id", page_links(F.col("html"), [[(tag, attr, value)]]).alias("p"))
    return (parsed.select("page_id", F.posexplode("p.c0.links").alias("pos", "link"))
            .select("page_id", F.col("pos").cast("int").alias("pos"), "link.href", "link.title",
                    "link.text"))


# --- catalog pages ----------------------------------------------------------------------

def _menu_pages(catalog_pages: DataFrame) -> DataFrame:
    return catalog_pages.where(F.col("url").endswith(MENU_URL_SUFFIX))


def _list_pages(catalog_pages: DataFrame) -> DataFrame:
    return catalog_pages.where(F.col("url").endswith(LIST_URL_SUFFIX))


def _parsed_menus(catalog_pages: DataFrame) -> DataFrame:
    """One row per menu page and kind: (page_id, fetched_at, kind, found, links)."""
    menus = _menu_pages(catalog_pages)
    parsed = menus.select("page_id", "fetched_at",
                          page_links(F.col("html"), [menu_container(k) for k in KINDS]).alias("p"))
    per_kind = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(f"p.c{i}.found").alias("found"),
                                  F.col(f"p.c{i}.links").alias("links"))
                         for i, k in enumerate(KINDS)])
    return parsed.select("page_id", "fetched_at", F.explode(per_kind).alias("k")).select(
        "page_id", "fetched_at", "k.kind", "k.found", "k.links")


def _type_label(kind: F.Column) -> F.Column:
    expr = None
    for k, label in SECTOR_TYPE_LABELS.items():
        expr = F.when(kind == k, F.lit(label)) if expr is None else expr.when(kind == k, F.lit(label))
    return expr


def _kind_order(kind: F.Column) -> F.Column:
    return F.array_position(F.array(*[F.lit(k) for k in KINDS]), kind).cast("int")


def _menu_links(catalog_pages: DataFrame) -> DataFrame:
    menus = _parsed_menus(catalog_pages)
    return menus.select("page_id", "fetched_at", "kind",
                        F.posexplode("links").alias("pos", "link")).where(F.col("pos") >= 1)


def _catalog_rows(catalog_pages: DataFrame, prefix: str) -> DataFrame:
    links = _menu_links(catalog_pages).where(F.col("link.title").isNotNull())
    code = F.substring_index(F.col("link.href"), ".", -1)
    return links.select("page_id", "fetched_at", "kind", F.col("pos").cast("int").alias("pos"),
                        code.alias("bk_code"), F.col("link.title").alias("bk_name"),
                        detail_url(code, prefix).alias("url"))


def sector_catalog(catalog_pages: DataFrame, prefix: str = DETAIL_URL_PREFIX) -> DataFrame:
    """Industry, concept and region sectors listed on every stored menu page.

    The first link of each menu container is its header and is skipped.
    """
    rows = _catalog_rows(catalog_pages, prefix)
    return rows.select("page_id", _type_label(F.col("kind")).alias("bk_type"), "pos", "bk_code",
                       "bk_name", "url")


def _industry_code(href: F.Column) -> F.Column:
    n = F.substring_index(F.element_at(F.split(href, "hy"), 2), ".", 1)
    return F.concat(F.when(F.length(n) == 3, F.lit("BK0")).otherwise(F.lit("BK")), n)


def _list_links(catalog_pages: DataFrame) -> DataFrame:
    parsed = _list_pages(catalog_pages).select(
        "page_id", "fetched_at", page_links(F.col("html"), [INDUSTRY_LIST]).alias("p"))
    return parsed.select("page_id", "fetched_at", F.col("p.c0.found").alias("found"),
                         F.col("p.c0.links").alias("links"))


def _industry_rows(catalog_pages: DataFrame, prefix: str) -> DataFrame:
    links = (_list_links(catalog_pages)
             .select("page_id", "fetched_at", F.posexplode("links").alias("pos", "link")))
    ok = F.col("link.href").contains("hy") & F.col("link.title").isNotNull()
    code = _industry_code(F.col("link.href"))
    return links.where(ok).select("page_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
                                  code.alias("bk_code"), F.col("link.title").alias("bk_name"),
                                  detail_url(code, prefix).alias("url"))


def industry_catalog(catalog_pages: DataFrame, prefix: str = DETAIL_URL_PREFIX) -> DataFrame:
    """Industry sectors from every stored industry-list page, codes taken from link addresses.

    The number after ``hy`` becomes the code: three digits get ``BK0``,
    anything else ``BK``, and longer codes are never cut.
    """
    rows = _industry_rows(catalog_pages, prefix)
    return rows.select("page_id", "pos", "bk_code", "bk_name",
                       F.lit(SECTOR_TYPE_LABELS["industry"]).alias("bk_type"), "url")


# --- member pages -----------------------------------------------------------------------

def _parsed_member_pages(member_pages: DataFrame) -> DataFrame:
    """One row per member page: table found, its links, and whether the page stops paging.

    The pages are parsed when this function is called, and the result is checkpointed.  So the stop-page aggregate
    and the records read each page's links without parsing again, and no links are shuffled by sector.
    """
    ensure_checkpoint_dir(member_pages.sparkSession)
    parsed = member_pages.select(
        "page_id", "bk_code", "page_no", "fetched_at",
        page_links(F.col("html"), [MEMBER_TABLE], with_pager=True).alias("p"))
    stop = ~F.col("p.pager.present") | F.coalesce(F.col("p.pager.cls") == "nolink", F.lit(False))
    return parsed.select("page_id", "bk_code", "page_no", "fetched_at",
                         F.col("p.c0.found").alias("found"), F.col("p.c0.links").alias("links"),
                         stop.alias("is_stop")).checkpoint()


def _page_stops(parsed: DataFrame) -> DataFrame:
    return (parsed.groupBy("bk_code")
            .agg(F.count(F.lit(1)).cast("int").alias("n_pages"),
                 F.min(F.when(F.col("is_stop"), F.col("page_no"))).alias("stop_page_no")))


def _records(pages: DataFrame, *keys: str) -> DataFrame:
    """Cut each page's table links into consecutive five-link records (incomplete last dropped)."""
    n_groups = F.floor(F.size("links") / 5).cast("int")
    groups = F.when(n_groups > 0, F.sequence(F.lit(0), n_groups - 1)).otherwise(F.array().cast("array<int>"))
    recs = F.transform(groups, lambda i: F.struct(
        i.alias("pos"), F.col("links")[i * 5]["text"].alias("stock_code"),
        F.col("links")[i * 5 + 1]["text"].alias("stock_name")))
    return pages.select(*keys, F.explode(recs).alias("r")).select(*keys, "r.pos", "r.stock_code",
                                                                    "r.stock_name")


def sector_members(member_pages: DataFrame) -> DataFrame:
    """Member stock codes and names per sector from its crawled, paginated table.

    Pages after the sector's stop page (the first page whose next-page link
    is missing or marked ``nolink``) are ignored; repeated stocks stay.
    """
    parsed = _parsed_member_pages(member_pages)
    stops = _page_stops(parsed).select("bk_code", "stop_page_no")
    kept = (parsed.join(stops, "bk_code")
            .where(F.col("stop_page_no").isNull() | (F.col("page_no") <= F.col("stop_page_no"))))
    return _records(kept, "bk_code", "page_no")


def member_link_records(member_pages: DataFrame) -> DataFrame:
    """Five-link records of every member page, paging ignored."""
    parsed = member_pages.select("page_id", page_links(F.col("html"), [MEMBER_TABLE]).alias("p"))
    return _records(parsed.select("page_id", F.col("p.c0.links").alias("links")), "page_id")


def member_page_stops(member_pages: DataFrame) -> DataFrame:
    """Per crawled sector: pages crawled, the stop page, and how many pages count."""
    parsed = _parsed_member_pages(member_pages)
    stops = _page_stops(parsed)
    keep = F.col("stop_page_no").isNull() | (F.col("page_no") <= F.col("stop_page_no"))
    kept = (parsed.join(stops.select("bk_code", "stop_page_no"), "bk_code")
            .groupBy("bk_code").agg(F.count(F.when(keep, 1)).cast("int").alias("n_kept")))
    return (stops.join(kept, "bk_code")
            .select("bk_code", "n_pages", F.col("stop_page_no").cast("int").alias("stop_page_no"),
                    "n_kept"))


# --- rejects ----------------------------------------------------------------------------

def page_rejects(catalog_pages: DataFrame, member_pages: DataFrame) -> DataFrame:
    """Containers and links the three extractions reject, one row each, with the reason."""
    cols = ["source", "page_id", "kind", "pos", "href", "reason"]
    menus = _parsed_menus(catalog_pages)
    menu_missing = menus.where(~F.col("found")).select(
        F.lit("catalog_pages").alias("source"), "page_id", "kind",
        F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("href"),
        F.lit("missing_container").alias("reason"))
    menu_untitled = (menus.select("page_id", "kind", F.posexplode("links").alias("pos", "link"))
                     .where((F.col("pos") >= 1) & F.col("link.title").isNull())
                     .select(F.lit("catalog_pages").alias("source"), "page_id", "kind",
                             F.col("pos").cast("int").alias("pos"), F.col("link.href").alias("href"),
                             F.lit("missing_title").alias("reason")))
    lists = _list_links(catalog_pages)
    list_missing = lists.where(~F.col("found")).select(
        F.lit("catalog_pages").alias("source"), "page_id", F.lit("list").alias("kind"),
        F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("href"),
        F.lit("missing_container").alias("reason"))
    href = F.col("link.href")
    reason = (F.when(~F.coalesce(href.contains("hy"), F.lit(False)), F.lit("missing_code"))
              .when(F.col("link.title").isNull(), F.lit("missing_title")))
    list_bad = (lists.select("page_id", F.posexplode("links").alias("pos", "link"))
                .withColumn("reason", reason).where(F.col("reason").isNotNull())
                .select(F.lit("catalog_pages").alias("source"), "page_id", F.lit("list").alias("kind"),
                        F.col("pos").cast("int").alias("pos"), href.alias("href"), "reason"))
    member = (member_pages.select("page_id", page_links(F.col("html"), [MEMBER_TABLE]).alias("p"))
              .where(~F.col("p.c0.found"))
              .select(F.lit("member_pages").alias("source"), "page_id", F.lit("members").alias("kind"),
                      F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("href"),
                      F.lit("missing_container").alias("reason")))
    return (menu_missing.select(cols).unionByName(menu_untitled.select(cols))
            .unionByName(list_missing.select(cols)).unionByName(list_bad.select(cols))
            .unionByName(member.select(cols)))


# --- loading extracted rows -------------------------------------------------------------

def catalog_load(catalog_pages: DataFrame, source: str = "web",
                 prefix: str = DETAIL_URL_PREFIX) -> DataFrame:
    """The newest extracted catalog, one row per sector code.

    Per code the row comes from the latest fetch (ties: larger page_id), then
    the first kind in the order industry, concept, region, then the smallest
    position; picked with one aggregate over a struct ordering.
    """
    rows = _catalog_rows(catalog_pages, prefix).withColumn("bk_code", clean_code("bk_code"))
    rows = rows.where(is_bk_code("bk_code"))
    pick = F.max(F.struct(F.col("fetched_at"), F.col("page_id"), (-_kind_order(F.col("kind"))).alias("k"),
                          (-F.col("pos")).alias("p"), F.col("kind"), F.col("bk_name"), F.col("url")))
    best = rows.groupBy("bk_code").agg(pick.alias("b"))
    return best.select(F.lit(source).alias("bk_source"), _type_label(F.col("b.kind")).alias("bk_type"),
                       "bk_code", F.col("b.bk_name").alias("bk_name"), F.col("b.url").alias("url"),
                       F.lit(None).cast("int").alias("use_flag"))


def catalog_load_report(catalog_pages: DataFrame, prefix: str = DETAIL_URL_PREFIX) -> DataFrame:
    """Extracted catalog rows whose code is not BK and four digits, or whose name exceeds 20 characters."""
    rows = _catalog_rows(catalog_pages, prefix).withColumn("clean", clean_code("bk_code"))
    problem = (F.when(~is_bk_code("clean"), F.lit("bad_code"))
               .when(F.char_length("bk_name") > 20, F.lit("long_name")))
    return (rows.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("page_id", "kind", "pos", "bk_code", "bk_name", "problem"))


def upsert_catalog(loaded: DataFrame, path: str) -> str:
    """Upsert sectors into the stored catalog keyed by code, compared without regard to case."""
    spark = loaded.sparkSession
    location = current_location(spark, path)
    if location is None:
        return replace_table(loaded, path)
    existing = spark.read.parquet(location)
    keep = existing.join(loaded.select(F.upper("bk_code").alias("_k")),
                         F.upper(existing["bk_code"]) == F.col("_k"), "left_anti")
    return replace_table(keep.unionByName(loaded), path)


def crawl_snapshot_date(member_pages: DataFrame) -> dt.date | None:
    """UTC date of the newest page fetch (one scalar)."""
    row = member_pages.agg(F.max("fetched_at").alias("t")).first()
    if row is None or row["t"] is None:
        return None
    t = row["t"]
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc)
    return t.date()


def _crawl_pairs(member_pages: DataFrame) -> DataFrame:
    recs = sector_members(member_pages)
    return recs.select(clean_code("bk_code").alias("bk_code"), strip("stock_code").alias("stock_code"),
                       strip("stock_name").alias("stock_name"))


def members_load(member_pages: DataFrame, members: DataFrame,
                 update_date: dt.date | None = None) -> DataFrame:
    """The latest crawl as a new members snapshot, with sector names and types attached."""
    update_date = update_date or crawl_snapshot_date(member_pages)
    pairs = _crawl_pairs(member_pages).where(is_stock_code("stock_code"))
    per_pair = pairs.groupBy("bk_code", "stock_code").agg(F.min("stock_name").alias("stock_name"))
    sectors = sector_snapshots(member_rows(members)).select("bk_code", "bk_name", "bk_type")
    return (per_pair.join(sectors, "bk_code", "left")
            .select("bk_code", "bk_name", "bk_type", "stock_code", "stock_name",
                    F.lit(update_date).cast("date").alias("update_date")))


def members_load_rejects(member_pages: DataFrame) -> DataFrame:
    """Crawled records whose trimmed stock code is not exactly six digits."""
    return _crawl_pairs(member_pages).where(~is_stock_code("stock_code"))


class SnapshotExists(RuntimeError):
    """The members table already holds the new snapshot date for a sector."""


def append_snapshot(snapshot: DataFrame, members_path: str, on_conflict: str = "error") -> int:
    """Append a members snapshot; a sector that already has that date fails the run
    before writing, or is skipped with ``on_conflict="skip"``."""
    spark = snapshot.sparkSession
    location = current_location(spark, members_path)
    if location is not None:
        stored = spark.read.parquet(location).select(
            clean_code("bk_code").alias("bk_code"), "update_date").distinct()
        clash = snapshot.join(stored, ["bk_code", "update_date"], "left_semi")
        if on_conflict == "error":
            if not clash.isEmpty():
                raise SnapshotExists("members already hold this snapshot for: "
                                     f"{[r.bk_code for r in clash.select('bk_code').distinct().limit(5).collect()]}")
        else:
            snapshot = snapshot.join(stored, ["bk_code", "update_date"], "left_anti")
    return keyed_append(snapshot, members_path, ["bk_code", "stock_code", "update_date"], "skip",
                        group_by="bk_code")


# --- catalog comparisons ----------------------------------------------------------------

def _latest_page_rows(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy().agg(F.max(F.struct("fetched_at", "page_id")).alias("m"))
    return rows.join(latest.select(F.col("m.page_id").alias("page_id")), "page_id", "left_semi")


def industry_catalog_diff(catalog_pages: DataFrame, prefix: str = DETAIL_URL_PREFIX) -> DataFrame:
    """Codes and names on which the menu's industry list and the industry-list page disagree."""
    menu = _latest_page_rows(_catalog_rows(catalog_pages, prefix).where(F.col("kind") == "industry"))
    lst = _latest_page_rows(_industry_rows(catalog_pages, prefix))

    def by_code(rows, name):
        return (rows.select(clean_code("bk_code").alias("bk_code"), "pos", "bk_name")
                .groupBy("bk_code").agg(F.min(F.struct("pos", "bk_name")).alias("s"))
                .select("bk_code", F.col("s.bk_name").alias(name), F.lit(True).alias(f"in_{name[:-5]}")))

    joined = by_code(menu, "menu_name").join(by_code(lst, "list_name"), "bk_code", "full_outer")
    in_menu = F.coalesce(F.col("in_menu"), F.lit(False))
    in_list = F.coalesce(F.col("in_list"), F.lit(False))
    differ = (~in_menu | ~in_list | ~F.col("menu_name").eqNullSafe(F.col("list_name")))
    return joined.where(differ).select("bk_code", in_menu.alias("in_menu"), in_list.alias("in_list"),
                                       "menu_name", "list_name")


def catalog_changes(catalog_pages: DataFrame, prefix: str = DETAIL_URL_PREFIX) -> DataFrame:
    """When each sector first and last appears in the monthly catalog fetches, and its renames."""
    rows = _catalog_rows(catalog_pages, prefix).withColumn("bk_code", clean_code("bk_code"))
    latest_kind = F.max(F.struct("fetched_at", "page_id", (-_kind_order(F.col("kind"))).alias("k"), "kind"))
    return (rows.groupBy("bk_code")
            .agg(latest_kind.alias("l"), F.min("fetched_at").alias("first_seen"),
                 F.max("fetched_at").alias("last_seen"),
                 F.count_distinct("page_id").cast("int").alias("n_pages"),
                 F.count_distinct("bk_name").cast("int").alias("n_names"))
            .select("bk_code", _type_label(F.col("l.kind")).alias("bk_type"), "first_seen", "last_seen",
                    "n_pages", "n_names"))


def crawl_gaps(catalog_pages: DataFrame, member_pages: DataFrame,
               prefix: str = DETAIL_URL_PREFIX) -> DataFrame:
    """Catalog sectors the crawl missed, crawled sectors outside the catalog, and crawls without a last page."""
    catalog = (_latest_page_rows(_catalog_rows(catalog_pages, prefix))
               .select(clean_code("bk_code").alias("bk_code")).where(is_bk_code("bk_code"))
               .distinct().withColumn("in_catalog", F.lit(True)))
    stops = (_page_stops(_parsed_member_pages(member_pages))
             .select(clean_code("bk_code").alias("bk_code"), "stop_page_no")
             .groupBy("bk_code").agg(F.min("stop_page_no").alias("stop"))
             .withColumn("crawled", F.lit(True)))
    both = catalog.join(stops, "bk_code", "full_outer")
    issues = F.array(
        F.when(F.col("in_catalog") & F.col("crawled").isNull(), F.lit("not_crawled")),
        F.when(F.col("crawled") & F.col("in_catalog").isNull(), F.lit("not_in_catalog")),
        F.when(F.col("crawled") & F.col("stop").isNull(), F.lit("no_stop")))
    return (both.select("bk_code", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue")))


def membership_changes(member_pages: DataFrame, members: DataFrame) -> DataFrame:
    """Stocks the latest crawl adds to or removes from each crawled sector's last snapshot."""
    crawl = (_crawl_pairs(member_pages).where(is_stock_code("stock_code"))
             .select("bk_code", "stock_code").distinct().withColumn("in_crawl", F.lit(True)))
    crawled = crawl.select("bk_code").distinct()
    stored = (latest_snapshot_rows(member_rows(members)).select("bk_code", "stock_code").distinct()
              .join(crawled, "bk_code", "left_semi").withColumn("in_store", F.lit(True)))
    both = crawl.join(stored, ["bk_code", "stock_code"], "full_outer")
    return (both.where(F.col("in_crawl").isNull() | F.col("in_store").isNull())
            .select("bk_code", "stock_code",
                    F.when(F.col("in_store").isNull(), "added").otherwise("removed").alias("change")))


# --- jobs --------------------------------------------------------------------------------

def sector_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return sector_catalog(Tables(spark, root).catalog_pages)


def industry_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return industry_catalog(Tables(spark, root).catalog_pages)


def sector_members_job(spark: SparkSession, root: str) -> DataFrame:
    return sector_members(Tables(spark, root).member_pages)


def extract_links_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_links(Tables(spark, root).member_pages)


def member_link_records_job(spark: SparkSession, root: str) -> DataFrame:
    return member_link_records(Tables(spark, root).member_pages)


def member_page_stops_job(spark: SparkSession, root: str) -> DataFrame:
    return member_page_stops(Tables(spark, root).member_pages)


def page_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return page_rejects(t.catalog_pages, t.member_pages)


def catalog_load_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_load(Tables(spark, root).catalog_pages)


def members_load_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return members_load(t.member_pages, t.members)


def industry_catalog_diff_job(spark: SparkSession, root: str) -> DataFrame:
    return industry_catalog_diff(Tables(spark, root).catalog_pages)


def catalog_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_changes(Tables(spark, root).catalog_pages)


def crawl_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return crawl_gaps(t.catalog_pages, t.member_pages)


def membership_changes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return membership_changes(t.member_pages, t.members)
