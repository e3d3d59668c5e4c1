"""Query entry points over a snapshot folder.

A snapshot folder holds the registry's tables as Parquet files named after
them: ``empresas`` and ``socios`` (raw rows), ``landed_files`` (the files of
a landing folder) and ``archives`` (downloaded ZIP archives).  Every
function here takes ``(spark, folder)`` and returns a lazy DataFrame, except
where the query's purpose is to write (jobs), in which case it writes under
a fresh folder inside ``spark.checkpoint.dir`` and returns what it stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.operators import (beneficiaries, cleansing, cliques, dependencies, documents, history, indicators, influence, names,
                                 outliers, ownership, people, profiles, quality, reach, reports, sketches)
from cadastral.operators.imputation import impute_size_codes, imputation_holdout_accuracy as holdout
from cadastral.operators.refine import silver_companies, silver_partners
from cadastral.plans import jobs
from cadastral.session import scratch_path
from cadastral.sources import archives as zips
from cadastral.sources import landing
from cadastral.sources.tables import table_overwrite, table_scan
from cadastral.streaming import alerts

from cadastral.functions.sql import decimal_comma_sql, foreign_sql, lenient_int_sql
from cadastral.schemas import COMPANIES, DISCOVERY_SUFFIXES, FILES_DDL, PARTNERS

EMBEDDED_JDBC_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def read_snapshot_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _raw(spark, folder):
    return read_snapshot_table(spark, folder, "empresas"), read_snapshot_table(spark, folder, "socios")


def _silver(spark, folder):
    e, s = _raw(spark, folder)
    return silver_companies(e), silver_partners(s)


def _gold(spark, folder):
    return indicators.gold_indicators(*_silver(spark, folder))


def _files(spark, folder):
    return read_snapshot_table(spark, folder, "landed_files")


def _archives(spark, folder):
    return read_snapshot_table(spark, folder, "archives")


# ---- refined and indicator layers -------------------------------------------

def silver_companies_query(spark, folder):
    """Refined companies: six columns under business names, codes and capital read as numbers."""
    return _silver(spark, folder)[0]


def silver_partners_query(spark, folder):
    """Refined partners: the first five columns under business names, as text."""
    return _silver(spark, folder)[1]


def company_partner_join(spark, folder):
    """Every refined company row paired with every refined partner row of the same key."""
    return indicators.company_partner_join(*_silver(spark, folder))


def partner_count(spark, folder):
    """Joined company-partner pairs per company key and size code."""
    return indicators.partner_count(*_silver(spark, folder))


def foreign_partner_flag(spark, folder):
    """Whether any joined partner is foreign, per company key and size code."""
    return indicators.foreign_partner_flag(*_silver(spark, folder))


def gold_rows(spark, folder):
    """The indicator rows computed straight from the raw tables (lazy, nothing stored)."""
    return _gold(spark, folder)


def gold_indicators(spark, folder):
    """The indicator job as it runs in production: refine the raw tables into
    stored refined tables, build gold from those, store it as
    ``final_result`` (a new version replaces the old one only on success)
    and return the stored rows."""
    root = scratch_path(spark, "layers")
    e, s = _raw(spark, folder)
    table_overwrite(silver_companies(e), f"{root}/silver/Empresas")
    table_overwrite(silver_partners(s), f"{root}/silver/Socios")
    return jobs.gold_job(spark, f"{root}/silver", f"{root}/gold")


def view_with_partners(spark, folder):
    """Gold rows of companies with at least one partner (all of them)."""
    return indicators.view_with_partners(_gold(spark, folder))


def view_foreign_partner(spark, folder):
    """Gold rows of companies with a foreign partner."""
    return indicators.view_foreign_partner(_gold(spark, folder))


def view_target(spark, folder):
    """Gold rows of target companies (size 03, more than one partner)."""
    return indicators.view_target(_gold(spark, folder))


def view_target_foreign(spark, folder):
    """Gold rows of target companies that also have a foreign partner."""
    return indicators.view_target_foreign(_gold(spark, folder))


def view_counts(spark, folder, show: bool = True):
    """The gold table and its three views counted in one pass; with
    ``show``, five rows of each view are printed, untruncated."""
    gold = jobs.gold_write(_gold(spark, folder), scratch_path(spark, "gold"))
    if show:
        views = {"with_partners": indicators.view_with_partners, "foreign_partner": indicators.view_foreign_partner,
                 "target": indicators.view_target}
        reports.previews_table({k: reports.preview(v(gold), 5) for k, v in views.items()}).show(truncate=False)
    return reports.view_counts(gold)


def preview(spark, folder, n: int = 5):
    """A repeatable preview of the first ``n`` gold rows."""
    return reports.preview(_gold(spark, folder), n)


def top_companies_by_partners(spark, folder, k: int = 20):
    """The ``k`` gold rows with the most partners, ranked."""
    return reports.top_companies_by_partners(_gold(spark, folder), k)


def partner_count_distribution(spark, folder):
    """How many gold rows have each partner count."""
    return reports.partner_count_distribution(_gold(spark, folder))


def gold_duplicate_keys(spark, folder):
    """Company keys on more than one gold row (conflicting size codes)."""
    return quality.gold_duplicate_keys(_gold(spark, folder))


def size_summary(spark, folder):
    """Company rows, gold groups, foreign groups and target groups per raw size code."""
    e, _ = _raw(spark, folder)
    return reports.size_summary(e, indicators.indicator_groups(*_silver(spark, folder)))


# ---- scalar readings ----------------------------------------------------------

def lenient_int(spark, folder):
    """Every distinct raw legal-form and role code with its integer reading."""
    from cadastral.functions import lenient_int as reading
    e, _ = _raw(spark, folder)
    raw = (e.select(F.col("natureza_juridica").alias("raw"))
           .unionByName(e.select(F.col("qualificacao_do_responsavel").alias("raw")))
           .where(F.col("raw").isNotNull()).distinct())
    return raw.select("raw", reading("raw").alias("value"))


def decimal_comma(spark, folder):
    """Every distinct raw capital text with its numeric reading."""
    from cadastral.functions import decimal_comma as reading
    e, _ = _raw(spark, folder)
    raw = e.select(F.col("capital_social_da_empresa").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", reading("raw").alias("value"))


LENIENT_INT_SQL = f"""
SELECT raw, {lenient_int_sql('raw')} AS value FROM (
  SELECT natureza_juridica AS raw FROM empresas UNION SELECT qualificacao_do_responsavel FROM empresas)
WHERE raw IS NOT NULL
"""

DECIMAL_COMMA_SQL = f"""
SELECT raw, {decimal_comma_sql('raw')} AS value
FROM (SELECT DISTINCT capital_social_da_empresa AS raw FROM empresas WHERE capital_social_da_empresa IS NOT NULL)
"""

NUMERIC_CODE_EQUALS_SQL = f"""
SELECT raw, {foreign_sql('raw')} AS is_foreign FROM (SELECT DISTINCT identificador_de_socio AS raw FROM socios)
"""


def numeric_code_equals(spark, folder):
    """Every distinct raw partner type (NULL included) and whether it is foreign."""
    from cadastral.functions import numeric_code_equals as reading
    _, s = _raw(spark, folder)
    raw = s.select(F.col("identificador_de_socio").alias("raw")).distinct()
    return raw.select("raw", reading("raw").alias("is_foreign"))


# ---- profiles, audits and sketches -------------------------------------------

def partner_type_counts(spark, folder):
    """Partner rows and companies per lenient partner-type reading."""
    return profiles.partner_type_counts(_raw(spark, folder)[1])


def partner_role_counts(spark, folder):
    """Partner rows per raw role code."""
    return profiles.partner_role_counts(_raw(spark, folder)[1])


def foreign_partner_countries(spark, folder):
    """Foreign partner rows and their companies per country code."""
    return profiles.foreign_partner_countries(_raw(spark, folder)[1])


def partner_entries_by_year(spark, folder):
    """Partner rows per year of joining (invalid dates under NULL)."""
    return profiles.partner_entries_by_year(_raw(spark, folder)[1])


def age_band_counts(spark, folder):
    """Partner rows per age band and partner type."""
    return profiles.age_band_counts(_raw(spark, folder)[1])


def representative_counts(spark, folder):
    """Rows naming a legal representative, per representative role."""
    return profiles.representative_counts(_raw(spark, folder)[1])


def capital_by_size(spark, folder):
    """Share capital per size code: rows, usable values, total and maximum."""
    return profiles.capital_by_size(_silver(spark, folder)[0])


def legal_form_summary(spark, folder):
    """Rows, distinct keys and total capital per legal-form code."""
    return profiles.legal_form_summary(_silver(spark, folder)[0])


def companies_without_partners(spark, folder):
    """Company keys no partner row refers to."""
    return quality.companies_without_partners(*_raw(spark, folder))


def orphan_partners(spark, folder):
    """Partner rows whose key matches no company, per key."""
    return quality.orphan_partners(*_raw(spark, folder))


def duplicate_company_rows(spark, folder):
    """Company rows delivered more than once."""
    return quality.duplicate_company_rows(_raw(spark, folder)[0])


def duplicate_partner_rows(spark, folder):
    """Partner rows delivered more than once."""
    return quality.duplicate_partner_rows(_raw(spark, folder)[1])


def conflicting_company_sizes(spark, folder):
    """Company keys listed with more than one size code."""
    return quality.conflicting_company_sizes(_raw(spark, folder)[0])


def key_format_audit(spark, folder):
    """Keys of either raw table that are not exactly eight digits."""
    return quality.key_format_audit(*_raw(spark, folder))


def cast_loss_report(spark, folder):
    """Company values present as text but lost when read as numbers."""
    return quality.cast_loss_report(_raw(spark, folder)[0])


def column_null_profile(spark, folder):
    """Nulls, blanks and distinct values of every raw column."""
    return quality.column_null_profile(*_raw(spark, folder))


def invalid_entry_dates(spark, folder):
    """Partner joining dates that are not real YYYYMMDD dates."""
    return quality.invalid_entry_dates(_raw(spark, folder)[1])


def approx_column_distincts(spark, folder):
    """Estimated distinct values of every raw column."""
    return sketches.approx_column_distincts(*_raw(spark, folder))


def approx_distinct_partners_by_size(spark, folder):
    """Estimated distinct persons among joined partners per size code."""
    return sketches.approx_distinct_partners_by_size(*_silver(spark, folder))


def approx_capital_quantiles(spark, folder):
    """Approximate capital quantiles per size code."""
    return sketches.approx_capital_quantiles(_silver(spark, folder)[0])


def frequent_partner_names(spark, folder, phi: float = 0.0005):
    """Partner names in at least a share ``phi`` of all partner rows."""
    return sketches.frequent_partner_names(_raw(spark, folder)[1], phi)


def partner_tenure_by_size(spark, folder):
    """Approximate years since joining of partners, per company size code.

    Measured at the newest snapshot date in the landed files' names, whose
    token holds the last digit of the year, the month and the day.  The year is the
    last one with that digit when the file arrived."""
    from cadastral.functions import snapshot_token

    e, s = _raw(spark, folder)
    token, arrived = snapshot_token("path"), F.year("modification_time")
    year = arrived - F.pmod(arrived - F.substring(token, 2, 1).cast("int"), F.lit(10))
    day = F.concat_ws("-", year, F.substring(token, 3, 2), F.substring(token, 5, 2))
    as_of = _files(spark, folder).where(token.isNotNull()).agg(F.max(day)).first()[0]
    return sketches.partner_tenure_by_size(silver_companies(e), s, as_of)


def sampled_companies(spark, folder, fraction: float = 0.01, seed: int = 42):
    """A repeatable Bernoulli sample of raw company rows."""
    return sketches.sampled_companies(_raw(spark, folder)[0], fraction, seed)


def size_code_imputation(spark, folder):
    """Companies of the second register, missing or '00' size codes filled in by the size model."""
    return impute_size_codes(silver_companies(read_snapshot_table(spark, folder, "empresas_porte")))


def imputation_holdout_accuracy(spark, folder):
    """Accuracy of the size model on held-out companies of the second register."""
    return holdout(silver_companies(read_snapshot_table(spark, folder, "empresas_porte")))


def ownership_depth_distribution(spark, folder):
    """Owned companies per distance below their nearest ultimate owner."""
    return reach.ownership_depth_distribution(corporate_ownership_edges(spark, folder))


def foreign_control(spark, folder):
    """Companies under foreign influence, directly or through chains of corporate owners."""
    return reach.foreign_control(_raw(spark, folder)[1], corporate_ownership_edges(spark, folder))


def target_exposure(spark, folder):
    """The nearest target company of every company linked to one through shared partners."""
    return reach.target_exposure(_gold(spark, folder), sketches.persons(_silver(spark, folder)[1]))


def ownership_group_profile(spark, folder):
    """Members, registered members, total capital and foreign-partnered members per corporate group."""
    c, p = _silver(spark, folder)
    return ownership.ownership_group_profile(ownership_groups(spark, folder), c, p)


def partner_portfolio(spark, folder):
    """Persons who are partners in two or more companies."""
    return people.partner_portfolio(_silver(spark, folder)[1])


def company_interlocks(spark, folder):
    """Company pairs sharing persons as partners."""
    return people.company_interlocks(_silver(spark, folder)[1])


def corporate_ownership_edges(spark, folder):
    """Owner-to-owned company edges read off legal-entity partners."""
    return ownership.corporate_ownership_edges(_raw(spark, folder)[1])


def ownership_groups(spark, folder):
    """Corporate groups: connected components of the ownership graph."""
    return ownership.ownership_groups(corporate_ownership_edges(spark, folder))


def ultimate_owners(spark, folder):
    """Top-level owners reaching each owned company, with chain length."""
    return ownership.ultimate_owners(corporate_ownership_edges(spark, folder))


def ownership_cycles(spark, folder):
    """Companies that own themselves through a chain of ownership."""
    return ownership.ownership_cycles(corporate_ownership_edges(spark, folder))


def owner_influence(spark, folder):
    """How much every company on an ownership edge controls, directly and through others."""
    return influence.owner_influence(corporate_ownership_edges(spark, folder))


def beneficial_owners(spark, folder, min_share: float = 0.25):
    """The people who ultimately hold a quarter or more of a company, directly or through corporate owners."""
    return beneficiaries.beneficial_owners(_raw(spark, folder)[1], min_share)


def close_knit_groups(spark, folder, min_shared: int = 2):
    """Groups of companies held together by triangles of shared partners."""
    return cliques.close_knit_groups(company_interlocks(spark, folder), min_shared)


def person_name_variants(spark, folder, min_similarity: float = 0.7):
    """Pairs of spellings that probably name one person."""
    return names.person_name_variants(_raw(spark, folder)[1], min_similarity)


def column_dependencies(spark, folder, max_exceptions: float = 0.01):
    """Columns of either raw table that others determine, with the number of exceptions."""
    found = [dependencies.column_dependencies(table, max_exceptions).select(F.lit(name).alias("table"), "*")
             for name, table in zip(("empresas", "socios"), _raw(spark, folder))]
    return found[0].unionByName(found[1])


def unusual_companies(spark, folder, seed: int = 42):
    """Every company with a score of how much it stands out."""
    return outliers.unusual_companies(*_silver(spark, folder), seed=seed)


def company_history(spark, folder):
    """Partner roles of every company over time, as versions, with its acquisitions in each.

    The joining months serve as snapshots.  Those of December arrive last and take their places in time."""
    socios = _raw(spark, folder)[1]
    states, path = history.role_states(socios), scratch_path(spark, "history")
    late = F.month("snapshot") == 12
    history.add_snapshots(spark, path, states.where(~late))
    versions = history.add_snapshots(spark, path, states.where(late))
    return history.with_acquisitions(versions, socios).select(
        "cnpj", "valid_from", "valid_to", F.col("state").alias("qualificacoes"), "acquisitions")


# ---- landing folder and archives ---------------------------------------------

_DISCOVERED_SQL = ("(path NOT LIKE '%/%' AND ("
                   + " OR ".join(f"suffix(path, '{x}')" for x in DISCOVERY_SUFFIXES) + "))")
_ROUTE_SQL = "(CASE WHEN upper(path) LIKE '%SOCIO%' THEN 'socios' WHEN upper(path) LIKE '%EMPRE%' THEN 'empresas' END)"

LANDED_FILE_SCAN_SQL = f"SELECT path AS file FROM landed_files WHERE {_DISCOVERED_SQL}"

ROUTE_FILES_SQL = f'SELECT path AS file, {_ROUTE_SQL} AS "table" FROM landed_files WHERE {_DISCOVERED_SQL}'

LANDING_SNAPSHOT_INVENTORY_SQL = """
SELECT upper(list_filter(string_split(regexp_extract(path, '[^/]*$'), '.'),
                         lambda x: regexp_matches(x, '^[Dd][0-9]{5}$'))[1]) AS snapshot,
       count(*) AS files, sum(length) AS bytes, timezone('UTC', min(modification_time)) AS first_arrival,
       timezone('UTC', max(modification_time)) AS last_arrival
FROM landed_files GROUP BY 1
"""

LANDING_ARRIVALS_BY_DAY_SQL = f"""
SELECT CAST(timezone('UTC', modification_time) AS DATE) AS day, count(*) AS files, sum(length) AS bytes,
       count(*) FILTER (WHERE {_DISCOVERED_SQL} AND {_ROUTE_SQL} IS NOT NULL) AS routed_files
FROM landed_files GROUP BY 1
"""

_COMPANY_SCHEMA = ",".join(f"{c}:string" for c in COMPANIES.columns)
_PARTNER_SCHEMA = ",".join(f"{c}:string" for c in PARTNERS.columns)
_FILES_SCHEMA = "path:string,modification_time:timestamp,length:bigint,content:binary"

TABLE_PROFILE_SQL = f"""
SELECT 'empresas' AS "table", count(*) AS row_count, '{_COMPANY_SCHEMA}' AS schema FROM empresas
UNION ALL SELECT 'socios', count(*), '{_PARTNER_SCHEMA}' FROM socios
UNION ALL SELECT 'landed_files', count(*), '{_FILES_SCHEMA}' FROM landed_files
UNION ALL SELECT 'archives', count(*), '{_FILES_SCHEMA}' FROM archives
"""


def landed_file_scan(spark, folder):
    """Landed files the raw load discovers; fails when there are none."""
    files = _files(spark, folder)
    landing.require_discovered(files)
    return landing.landed_file_scan(files)


def route_files(spark, folder):
    """Discovered landed files with the raw table each belongs to."""
    return landing.route_files(_files(spark, folder))


def csv_scan_companies(spark, folder):
    """Raw company rows parsed from the landed company files."""
    return landing.csv_scan_companies(_files(spark, folder))


def csv_scan_partners(spark, folder):
    """Raw partner rows parsed from the landed partner files."""
    return landing.csv_scan_partners(_files(spark, folder))


def malformed_landed_lines(spark, folder):
    """Lines of routed landed files with the wrong number of fields."""
    return landing.field_count_mismatches(_files(spark, folder))


def skipped_landing_names(spark, folder):
    """Landed files and archive members the raw load never reads, with the reason."""
    return jobs.skipped_landing_names(_files(spark, folder), _archives(spark, folder))


def landing_snapshot_inventory(spark, folder):
    """Landed files per snapshot date token: count, bytes, first and last arrival."""
    from cadastral.functions import snapshot_token
    files = _files(spark, folder)
    return files.groupBy(snapshot_token("path").alias("snapshot")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes"),
        F.min("modification_time").alias("first_arrival"), F.max("modification_time").alias("last_arrival"))


def zip_scan(spark, folder):
    """Text lines of the selected members of every readable archive."""
    return zips.zip_scan(_archives(spark, folder))


def zip_member_filter(spark, folder):
    """Every member of every readable archive, and whether it is extracted."""
    return zips.zip_member_filter(_archives(spark, folder))


def zip_manifest(spark, folder):
    """Selected members per archive, or an error row for an unreadable archive."""
    return zips.zip_manifest(_archives(spark, folder))


def table_profile(spark, folder):
    """Row count and schema of each raw input table."""
    return reports.table_profile({name: read_snapshot_table(spark, folder, name)
                                  for name in ("empresas", "socios", "landed_files", "archives")})


def layer_inspection(spark, folder, show: bool = True):
    """Row count and columns of every layer; with ``show``, five rows of
    each table are printed, untruncated."""
    e, s = _raw(spark, folder)
    c, p = silver_companies(e), silver_partners(s)
    gold = jobs.gold_write(indicators.gold_indicators(c, p), scratch_path(spark, "gold"))
    inspection = jobs.inspect_layers(e, s, c, p, gold)
    if show:
        tables = dict(list(inspection.previews.items())[:5])
        reports.previews_table(tables).show(n=50, truncate=False)
    return inspection.layers


# ---- jobs that write ------------------------------------------------------------

def archive_extract(spark, folder, skip_corrupt: bool = False):
    """Extract selected members into a fresh landing folder; the report of
    what was landed (and of unreadable archives) is stored and returned."""
    root = scratch_path(spark, "archive-extract")
    report = table_overwrite(zips.extract_members(_archives(spark, folder), f"{root}/landing"),
                             f"{root}/reports/extracted")
    out = spark.read.parquet(report)
    if not skip_corrupt:
        jobs.require_readable(out)
    return out


def bronze_load(spark, folder, show: bool = True):
    """Load the landed files into the raw tables; returns what was loaded per
    file and, with ``show``, prints some of the names the load never reads.
    All of them are stored beside the tables."""
    result = jobs.bronze_job(_files(spark, folder), scratch_path(spark, "bronze"))
    if show:
        result.skipped.show(truncate=False)
    return result.loaded


def silver_refine(spark, folder):
    """Write both refined tables; returns their row counts."""
    e, s = _raw(spark, folder)
    return jobs.silver_write(silver_companies(e), silver_partners(s), scratch_path(spark, "silver"))


def table_overwrite_query(spark, folder):
    """Write the raw companies twice to a versioned table and read it back."""
    e, _ = _raw(spark, folder)
    path = scratch_path(spark, "table") + "/empresas"
    table_overwrite(e, path)
    table_overwrite(e, path)
    return table_scan(spark, path)


def gold_rerun_after_stop(spark, folder):
    """Start a gold build, stop it, rerun it; return the stored table."""
    gold_dir = scratch_path(spark, "gold")
    jobs.stopped(spark, lambda: jobs.gold_write(_gold(spark, folder), gold_dir))
    return jobs.gold_write(_gold(spark, folder), gold_dir)


def jdbc_url(spark) -> tuple[str, dict[str, str]]:
    """JDBC target from the session (``spark.cadastral.jdbc.url``, ``.user``,
    ``.password``, ``.driver``), else a private in-memory embedded database
    that lives inside this Spark JVM only."""
    url = spark.conf.get("spark.cadastral.jdbc.url", None)
    props = {}
    for key in ("user", "password", "driver"):
        value = spark.conf.get(f"spark.cadastral.jdbc.{key}", None)
        if value:
            props[key] = value
    if url:
        return url, props
    return f"jdbc:derby:memory:cadastral_{uuid.uuid4().hex[:8]};create=true", {"driver": EMBEDDED_JDBC_DRIVER}


def jdbc_export_gold(spark, folder):
    """Export gold to a database table and read it back."""
    url, props = jdbc_url(spark)
    gold = jobs.gold_write(_gold(spark, folder), scratch_path(spark, "gold"))
    _, exported = jobs.export_gold(gold, url, properties=props)
    return exported


def end_to_end_run(spark, folder, skip_corrupt: bool = False):
    """Archives and landed files through every layer to a database table."""
    url, props = jdbc_url(spark)
    result = jobs.end_to_end_run(_archives(spark, folder), _files(spark, folder),
                                 scratch_path(spark, "run"), url, props, skip_corrupt=skip_corrupt)
    jobs.show_inspection(result.inspection)
    return result.exported


def gold_all_sources(spark, folder):
    """Gold over the raw tables, the landed files and the archives together."""
    e, s = _raw(spark, folder)
    companies, partners = jobs.all_sources(e, s, _files(spark, folder), _archives(spark, folder))
    return indicators.gold_indicators(silver_companies(companies), silver_partners(partners))


def company_documents(spark, folder, page_size: int = 1000):
    """Store a lookup document per company, its partner list in pages; returns all pages."""
    return documents.store_documents(documents.company_documents(*_silver(spark, folder), page_size),
                                     scratch_path(spark, "documents"))


def target_alerts(spark, folder):
    """Watch the landed files and store one alert per company when they first make it a target company."""
    # a stream accepts a table that is a single file only as a match of a pattern
    files = spark.readStream.schema(FILES_DDL).parquet(f"{folder.rstrip('/')}/landed_files.parque[t]")
    root = scratch_path(spark, "alerts")
    alerts.start_alert_stream(files, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return alerts.stored_alerts(spark, f"{root}/table")


# ---- cleansing and refresh ---------------------------------------------------------

def registry_cleanse(spark, folder):
    """Clean both raw tables into stored ones; returns raw and clean rows per repaired key."""
    return cleansing.registry_cleanse(*_raw(spark, folder), scratch_path(spark, "clean"))


def indicator_changes(spark, folder):
    """Companies whose indicators change when landed files and archives are added to the raw tables."""
    path = f"{scratch_path(spark, 'gold')}/final_result"
    old = spark.read.parquet(table_overwrite(_gold(spark, folder), path))
    new = spark.read.parquet(table_overwrite(gold_all_sources(spark, folder), path))
    return indicators.indicator_changes(old, new)
