"""Provider master data: territories, affiliations, parents and hierarchies.

The directory grows with the data, so it is never hinted for broadcast;
joins to it run as shuffle joins that adaptive execution may still turn
into broadcasts at runtime when the measured side is small.  The ZIP to
territory map is a fixed dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimweave.functions.text import blank_to_null, collapse_spaces, empty_to_null, zip5
from claimweave.operators.picks import first_per_group
from claimweave.plans.attribution import is_individual, is_organization
from claimweave.plans.claims import MEDICAL, TX_KINDS, tag_events
from claimweave.session import shared_dir


def zip_dimension(zip_territory: DataFrame) -> DataFrame:
    """One territory per ZIP: the lowest territory_id with its own name and region."""
    best = zip_territory.groupBy("zipcode").agg(F.min(F.struct(
        "territory_id", "territory_name", "region_id", "region_name")).alias("t"))
    return best.select("zipcode", "t.territory_id", "t.territory_name", "t.region_id",
                       "t.region_name")


def territory_of_zip(df: DataFrame, zip_col: str, zips: DataFrame) -> DataFrame:
    """Attach territory columns for a five-digit ZIP text column."""
    dim = zip_dimension(zips)
    return df.join(dim, F.col(zip_col).cast("bigint") == dim["zipcode"], "left").drop("zipcode")


def zip_territory_assign(providers: DataFrame, zip_territory: DataFrame) -> DataFrame:
    """Five-digit ZIP of every provider (its organisation's, else its own) and territory."""
    hco = providers.select(F.col("npi").alias("hco_key"), F.col("provider_zip").alias("hco_zip"))
    own = providers.select("npi", F.trim("hco_primary_npi").alias("hco_key"), "provider_zip")
    j = own.join(hco, "hco_key", "left")
    hz, oz = zip5(F.col("hco_zip")), zip5(F.col("provider_zip"))
    with_zip = j.select("npi", F.coalesce(hz, oz).alias("zip5"),
                        F.when(hz.isNotNull(), "HCO").when(oz.isNotNull(), "OWN")
                        .alias("zip_source"))
    return territory_of_zip(with_zip, "zip5", zip_territory).select(
        "npi", "zip5", "zip_source", "territory_id", "territory_name", "region_id")


def link_versions(affiliations: DataFrame) -> DataFrame:
    """State of every affiliation: its latest dated version."""
    dated = affiliations.where(F.col("modified_date").isNotNull()).select(
        "affiliation_id", F.trim("entity_npi").alias("entity_npi"),
        F.trim("parent_hco_npi").alias("parent_hco_npi"), "status", "modified_date",
        "status_update_time")
    return first_per_group(dated, ["affiliation_id"], [
        F.col("modified_date").desc(), F.col("status_update_time").desc_nulls_last(),
        F.col("parent_hco_npi").asc(), F.col("entity_npi").asc(),
        F.col("status").asc_nulls_last()])


def current_links(affiliations: DataFrame) -> DataFrame:
    """Affiliations whose latest version is active."""
    return (link_versions(affiliations)
            .where(F.upper(F.trim("status")) == "ACTIVE"))


def best_affiliation(providers: DataFrame, affiliations: DataFrame) -> DataFrame:
    """Each individual's reporting organisation: latest active link, else directory."""
    links = first_per_group(current_links(affiliations), ["entity_npi"], [
        F.col("modified_date").desc(), F.col("parent_hco_npi").asc()])
    inds = providers.where(is_individual()).select(
        "npi", blank_to_null("hco_primary_npi").alias("dir_hco"))
    j = inds.join(links.select(F.col("entity_npi").alias("npi"),
                               F.col("parent_hco_npi").alias("link_hco"),
                               F.col("modified_date").alias("link_date")), "npi", "left")
    has_link = F.col("link_hco").isNotNull()
    return j.select(
        "npi", F.coalesce("link_hco", "dir_hco").alias("hco_npi"),
        F.when(has_link, "AFFILIATION").when(F.col("dir_hco").isNotNull(), "DIRECTORY")
        .alias("source"),
        F.when(has_link, F.col("link_date")).alias("modified_date"))


def _words(col: Column) -> Column:
    return F.filter(F.split(F.upper(F.coalesce(col, F.lit(""))), "[^A-Z]+"),
                    lambda w: F.length(w) >= 4)


def primary_affiliation(providers: DataFrame, affiliations: DataFrame) -> DataFrame:
    """One primary organisation per individual with active links, with the reason.

    The only parent; else the one parent whose specialty shares a word of at
    least four letters with the individual's; else the latest link.
    """
    individuals = providers.where(F.upper(F.trim("provider_type")) == "INDIVIDUAL").select(
        F.col("npi").alias("entity_npi"))
    links = current_links(affiliations).join(individuals, "entity_npi", "left_semi")
    spec = providers.select("npi", _words(F.col("primary_specialty")).alias("w"))
    pairs = (links.select("entity_npi", "parent_hco_npi", "modified_date")
             .join(spec.select(F.col("npi").alias("entity_npi"), F.col("w").alias("iw")),
                   "entity_npi", "left")
             .join(spec.select(F.col("npi").alias("parent_hco_npi"), F.col("w").alias("pw")),
                   "parent_hco_npi", "left")
             .withColumn("match", F.coalesce(F.arrays_overlap("iw", "pw"), F.lit(False))))
    per = pairs.groupBy("entity_npi").agg(
        F.count_distinct("parent_hco_npi").alias("n_parents"),
        F.count_distinct(F.when(F.col("match"), F.col("parent_hco_npi"))).alias("n_match"),
        F.min("parent_hco_npi").alias("only"),
        F.min(F.when(F.col("match"), F.col("parent_hco_npi"))).alias("matched"))
    latest = first_per_group(pairs, ["entity_npi"], [F.col("modified_date").desc(),
                                                      F.col("parent_hco_npi").asc()])
    j = per.join(latest.select("entity_npi", F.col("parent_hco_npi").alias("latest")),
                 "entity_npi")
    return j.select(
        F.col("entity_npi").alias("npi"),
        F.when(F.col("n_parents") == 1, F.col("only"))
        .when(F.col("n_match") == 1, F.col("matched")).otherwise(F.col("latest"))
        .alias("hco_npi"),
        F.when(F.col("n_parents") == 1, "ONLY_LINK")
        .when(F.col("n_match") == 1, "SPECIALTY_MATCH").otherwise("LATEST_DATE")
        .alias("reason"))


def affiliation_spread(providers: DataFrame, affiliations: DataFrame,
                       territory: DataFrame) -> DataFrame:
    """Histogram of individuals by number of active organisations and of territories."""
    inds = providers.where(is_individual()).select(F.col("npi").alias("entity_npi"))
    links = (current_links(affiliations).join(inds, "entity_npi", "left_semi")
             .select("entity_npi", "parent_hco_npi").distinct())
    terr = territory.select(F.col("npi").alias("parent_hco_npi"), "territory_id")
    per = (links.join(terr, "parent_hco_npi", "left").groupBy("entity_npi")
           .agg(F.count_distinct("parent_hco_npi").alias("hcos"),
                F.count_distinct("territory_id").alias("territories")))

    def band(c: str) -> Column:
        return F.when(F.col(c) >= 4, "4+").otherwise(F.col(c).cast("string"))

    long = per.select(F.explode(F.array(
        F.struct(F.lit("HCOS").alias("measure"), band("hcos").alias("band")),
        F.struct(F.lit("TERRITORIES").alias("measure"), band("territories").alias("band"))))
        .alias("r")).select("r.*")
    return long.groupBy("measure", "band").agg(F.count("*").alias("providers"))


PARENT_LEVELS = (("TOP", "top_parent_npi"), ("IMMEDIATE", "immediate_parent_npi"),
                 ("HOSPITAL", "hospital_parent_npi"))


def organizations(providers: DataFrame) -> DataFrame:
    return providers.where(is_organization())


def resolve_parent(providers: DataFrame) -> DataFrame:
    """Reporting parent of each organisation: top, else immediate, else hospital."""
    orgs = organizations(providers)
    cands = orgs.select("npi", F.explode(F.array(*[
        F.struct(F.lit(i).alias("lvl"), F.lit(name).alias("parent_level"),
                 blank_to_null(col).alias("parent_npi"))
        for i, (name, col) in enumerate(PARENT_LEVELS)])).alias("c")).select("npi", "c.*")
    names = providers.select(F.col("npi").alias("parent_npi"),
                             F.trim("organization_name").alias("parent_name"))
    usable = cands.join(names, "parent_npi")
    best = first_per_group(usable, ["npi"], [F.col("lvl").asc()])
    self_name = F.trim("organization_name")
    j = orgs.select("npi", self_name.alias("own_name")).join(
        best.select("npi", "parent_npi", "parent_level", "parent_name"), "npi", "left")
    found = F.col("parent_npi").isNotNull()
    return j.select("npi", F.when(found, F.col("parent_npi")).otherwise(F.col("npi"))
                    .alias("parent_npi"),
                    F.when(found, F.col("parent_level")).otherwise("SELF").alias("parent_level"),
                    F.when(found, F.col("parent_name")).otherwise(F.col("own_name"))
                    .alias("parent_name"))


def expand_children(providers: DataFrame, base: DataFrame, p) -> DataFrame:
    """All organisations under the top parents of treating (billing) organisations."""
    orgs = organizations(providers).select(
        "npi", F.coalesce(blank_to_null("top_parent_npi"), F.col("npi")).alias("top"))
    billed = (tag_events(base, p, p.history_start, p.as_of)
              .where((F.col("source") == MEDICAL) & F.col("kind").isin(*TX_KINDS))
              .select(F.col("billing_npi").alias("npi")).where(F.col("npi").isNotNull())
              .distinct().withColumn("is_target", F.lit(True)))
    flagged = orgs.join(billed, "npi", "left")
    families = flagged.where(F.col("is_target")).select("top").distinct()
    sizes = orgs.groupBy("top").agg(F.count("*").alias("child_count"))
    return (flagged.join(families, "top", "left_semi").join(sizes, "top")
            .select(F.col("top").alias("top_parent_npi"), "npi",
                    F.coalesce("is_target", F.lit(False)).alias("is_target"), "child_count"))


def hco_hierarchy_closure(providers: DataFrame) -> DataFrame:
    """Ultimate root of every organisation along immediate-parent links, to any depth.

    One join per level: every organisation walks one edge per pass, carrying
    the path it has visited (bounded by the hierarchy depth), until it
    reaches a node without a parent or revisits a node (a cycle, rooted at
    its smallest npi).  Paths only grow and a repeat ends a walk, so the loop
    ends after at most as many passes as there are organisations.  The
    frontier is checkpointed every pass so lineage stays one level long.
    """
    orgs = organizations(providers).select("npi", blank_to_null("immediate_parent_npi")
                                           .alias("parent"))
    org_ids = orgs.select(F.col("npi").alias("parent"))
    edges = (orgs.where(F.col("parent").isNotNull() & (F.col("parent") != F.col("npi")))
             .join(org_ids, "parent", "left_semi")
             .select(F.col("npi").alias("cur"), F.col("parent").alias("nxt")))
    walk = orgs.select("npi", F.col("npi").alias("cur"), F.array("npi").alias("path"))
    shared_dir(providers.sparkSession)
    finished_parts = []
    while True:
        step = walk.join(edges, "cur", "left")
        finished_root = step.where(F.col("nxt").isNull()).select(
            "npi", F.col("cur").alias("root_npi"), (F.size("path") - 1).alias("depth"),
            F.lit(False).alias("cycle"))
        looped = step.where(F.col("nxt").isNotNull() & F.array_contains("path", F.col("nxt")))
        cyc = F.slice("path", F.array_position("path", F.col("nxt")).cast("int"),
                      F.size("path"))
        finished_cycle = looped.select("npi", F.array_min(cyc).alias("root_npi"),
                                       (F.size("path") - 1).alias("depth"),
                                       F.lit(True).alias("cycle"))
        finished_parts.append(finished_root.unionByName(finished_cycle))
        walk = (step.where(F.col("nxt").isNotNull() & ~F.array_contains("path", F.col("nxt")))
                .select("npi", F.col("nxt").alias("cur"),
                        F.concat("path", F.array("nxt")).alias("path"))).checkpoint()
        if walk.isEmpty():
            break
    done = finished_parts[0]
    for part in finished_parts[1:]:
        done = done.unionByName(part)
    return done.select("npi", "root_npi", F.col("depth").cast("int"), "cycle")


def standardize_names(change_requests: DataFrame, providers: DataFrame) -> DataFrame:
    """One name per requested provider id; the directory name settles conflicts."""
    hcp = change_requests.where(
        (F.col("object_type") == "OTX-0000-HCP") & blank_to_null("entity_npi").isNotNull()
        & (blank_to_null("first_name").isNotNull() | blank_to_null("last_name").isNotNull()))
    named = hcp.select(F.trim("entity_npi").alias("entity_npi"),
                       collapse_spaces(F.concat_ws(" ", F.trim("first_name"),
                                                   F.trim("last_name"))).alias("name"))
    per = named.groupBy("entity_npi").agg(F.count_distinct("name").alias("request_names"),
                                         F.min("name").alias("only_name"))
    directory = providers.select(
        F.col("npi").alias("entity_npi"),
        collapse_spaces(F.concat_ws(" ", F.trim("first_name"), F.trim("last_name")))
        .alias("dir_name"), F.lit(True).alias("in_dir"))
    j = per.join(directory, "entity_npi", "left")
    one = F.col("request_names") == 1
    return j.select(
        "entity_npi",
        F.when(one, F.col("only_name")).when(F.col("in_dir"), F.col("dir_name")).alias("name"),
        F.when(one, "REQUEST").when(F.col("in_dir"), "DIRECTORY").otherwise("CONFLICT")
        .alias("source"), "request_names")


def specialty_roster(providers: DataFrame, affiliations: DataFrame, territory: DataFrame,
                     keyword: str = "Pharmacist") -> DataFrame:
    """Individuals whose specialty contains ``keyword``, with organisation and address."""
    kw = keyword.upper()
    inds = providers.where(is_individual() & (
        F.coalesce(F.upper("primary_specialty").contains(kw), F.lit(False))
        | F.coalesce(F.upper("secondary_specialty").contains(kw), F.lit(False))))
    aff = best_affiliation(providers, affiliations).select("npi", "hco_npi")
    orgs = providers.select(F.col("npi").alias("hco_npi"),
                            F.trim("organization_name").alias("hco_name"),
                            empty_to_null("provider_address").alias("hco_address"))
    j = (inds.join(aff, "npi", "left").join(orgs, "hco_npi", "left")
         .join(territory.select("npi", "zip5"), "npi", "left"))
    return j.select("npi", "first_name", "last_name", "primary_specialty", "hco_npi",
                    "hco_name",
                    F.coalesce("hco_address", F.trim("provider_address")).alias("address"),
                    "zip5")


def source_overlap(medical: DataFrame, pharmacy: DataFrame, providers: DataFrame) -> DataFrame:
    """Provider ids found in claims, in the directory, or both, with claim-row counts."""
    def ids(df: DataFrame, cols) -> DataFrame:
        arr = F.array_distinct(F.array(*[blank_to_null(c) for c in cols]))
        return df.select(F.explode(arr).alias("npi")).where(F.col("npi").isNotNull())

    left = (ids(medical, ["rendering_npi", "referring_npi", "billing_npi"])
            .unionByName(ids(pharmacy, ["prescriber_npi", "pharmacy_npi"]))
            .groupBy("npi").agg(F.count("*").alias("claim_rows")))
    right = providers.select("npi", F.lit(True).alias("in_dir")).distinct()
    j = left.join(right, "npi", "full")
    return j.select("npi", F.when(F.col("claim_rows").isNotNull() & F.col("in_dir"), "BOTH")
                    .when(F.col("claim_rows").isNotNull(), "LEFT_ONLY").otherwise("RIGHT_ONLY")
                    .alias("presence"),
                    F.coalesce("claim_rows", F.lit(0)).cast("bigint").alias("claim_rows"))


# DuckDB statement of ZIP and territory assignment.
_ZIP5 = ("CASE WHEN regexp_full_match(trim(split_part(trim({c}), '-', 1)), '[0-9]{{1,5}}') "
         "THEN lpad(trim(split_part(trim({c}), '-', 1)), 5, '0') END")
ZIP_TERRITORY_ASSIGN_SQL = f"""
WITH zt AS (
  SELECT zipcode, territory_id, territory_name, region_id FROM (
    SELECT *, row_number() OVER (PARTITION BY zipcode
                                 ORDER BY territory_id, territory_name, region_id,
                                          region_name) AS rn
    FROM zip_territory) WHERE rn = 1
),
zp AS (
  SELECT p.npi, {_ZIP5.format(c='h.provider_zip')} AS hz, {_ZIP5.format(c='p.provider_zip')} AS oz
  FROM providers p LEFT JOIN providers h ON h.npi = trim(p.hco_primary_npi)
)
SELECT npi, coalesce(hz, oz) AS zip5,
       CASE WHEN hz IS NOT NULL THEN 'HCO' WHEN oz IS NOT NULL THEN 'OWN' END AS zip_source,
       zt.territory_id, zt.territory_name, zt.region_id
FROM zp LEFT JOIN zt ON zt.zipcode = TRY_CAST(coalesce(hz, oz) AS BIGINT)
"""

# DuckDB statement of each individual's reporting organisation.
BEST_AFFILIATION_SQL = """
WITH v AS (
  SELECT * FROM (
    SELECT affiliation_id, trim(entity_npi) AS entity_npi, trim(parent_hco_npi) AS parent,
           status, modified_date,
           row_number() OVER (PARTITION BY affiliation_id
                              ORDER BY modified_date DESC, status_update_time DESC NULLS LAST,
                                       trim(parent_hco_npi), trim(entity_npi),
                                       status ASC NULLS LAST) AS rn
    FROM affiliations WHERE modified_date IS NOT NULL) WHERE rn = 1
),
cur AS (
  SELECT * FROM (
    SELECT entity_npi, parent, modified_date,
           row_number() OVER (PARTITION BY entity_npi ORDER BY modified_date DESC, parent) AS rn
    FROM v WHERE upper(trim(status)) = 'ACTIVE') WHERE rn = 1
),
ind AS (
  SELECT npi, CASE WHEN upper(trim(hco_primary_npi)) IN ('', '-', 'UNKNOWN') THEN NULL
                   ELSE trim(hco_primary_npi) END AS dir_hco
  FROM providers WHERE upper(trim(provider_type)) = 'INDIVIDUAL'
)
SELECT ind.npi, coalesce(cur.parent, ind.dir_hco) AS hco_npi,
       CASE WHEN cur.parent IS NOT NULL THEN 'AFFILIATION'
            WHEN ind.dir_hco IS NOT NULL THEN 'DIRECTORY' END AS source,
       cur.modified_date
FROM ind LEFT JOIN cur ON cur.entity_npi = ind.npi
"""

# DuckDB statement of each organisation's reporting parent.
RESOLVE_PARENT_SQL = """
WITH org AS (SELECT * FROM providers WHERE upper(trim(provider_type)) = 'ORGANIZATION'),
cand AS (
  SELECT npi, 0 AS lvl, 'TOP' AS level, top_parent_npi AS raw FROM org
  UNION ALL SELECT npi, 1, 'IMMEDIATE', immediate_parent_npi FROM org
  UNION ALL SELECT npi, 2, 'HOSPITAL', hospital_parent_npi FROM org
),
cand2 AS (
  SELECT npi, lvl, level, CASE WHEN upper(trim(raw)) IN ('', '-', 'UNKNOWN') THEN NULL
                               ELSE trim(raw) END AS pn FROM cand
),
usable AS (
  SELECT cand.npi, cand.lvl, cand.level, cand.pn, trim(p.organization_name) AS pname
  FROM cand2 cand JOIN providers p ON p.npi = cand.pn
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY npi ORDER BY lvl) AS rn FROM usable)
  WHERE rn = 1
)
SELECT o.npi, coalesce(b.pn, o.npi) AS parent_npi, coalesce(b.level, 'SELF') AS parent_level,
       CASE WHEN b.pn IS NOT NULL THEN b.pname ELSE trim(o.organization_name) END AS parent_name
FROM org o LEFT JOIN best b ON b.npi = o.npi
"""


# -- directory records: addresses, licences, identifiers, registry ----------
ADDRESS_SCHEMA = ("entity_npi string, entity_type string, record_state string, "
                  "address_status string, verification_status string, address_line_1 string, "
                  "postal_code string, modified_date timestamp")
LICENSE_SCHEMA = ("entity_npi string, entity_type string, type string, number string, "
                  "status string, record_state string, expiration_date date, "
                  "status_update_time timestamp")
IDENTIFIER_SCHEMA = "entity_npi string, id string, entity_type string, is_displayed boolean"


def best_address(providers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Latest valid, active, verified address per organisation, else the directory's.

    The fallback takes street and ZIP together from the directory row, never
    a street from one source with a ZIP from another.
    """
    ok = ((F.upper(F.trim("record_state")) == "VALID")
          & (F.upper(F.trim("address_status")) == "ACTIVE")
          & (F.upper(F.trim("verification_status")) == "VERIFIED")
          & empty_to_null("address_line_1").isNotNull())
    recs = first_per_group(addresses.where(ok), ["entity_npi"], [
        F.col("modified_date").desc_nulls_last(), F.col("address_line_1").asc(),
        F.col("postal_code").asc_nulls_last()])
    orgs = organizations(providers).select(
        "npi", empty_to_null("provider_address").alias("dir_street"),
        zip5(F.col("provider_zip")).alias("dir_zip"))
    j = orgs.join(recs.select(F.col("entity_npi").alias("npi"),
                              F.trim("address_line_1").alias("rec_street"),
                              zip5(F.col("postal_code")).alias("rec_zip"),
                              F.col("modified_date").alias("rec_date")), "npi", "left")
    has_rec = F.col("rec_street").isNotNull()
    return j.select("npi",
                    F.when(has_rec, F.col("rec_street")).otherwise(F.col("dir_street"))
                    .alias("address_line_1"),
                    F.when(has_rec, F.col("rec_zip")).otherwise(F.col("dir_zip"))
                    .alias("postal_code"),
                    F.when(has_rec, "ADDRESS_RECORD")
                    .when(F.col("dir_street").isNotNull(), "DIRECTORY").alias("source"),
                    F.when(has_rec, F.col("rec_date")).alias("modified_date"))


def corroborated_address(providers: DataFrame, addresses: DataFrame,
                         territory: DataFrame) -> DataFrame:
    """Each individual's address, preferring one whose ZIP the directory confirms."""
    inds = providers.where(is_individual()).select("npi")
    confirm = territory.select(F.col("npi").alias("entity_npi"), F.col("zip5").alias("dir_zip"))
    recs = (addresses.where(empty_to_null("address_line_1").isNotNull())
            .join(inds.select(F.col("npi").alias("entity_npi")), "entity_npi", "left_semi")
            .join(confirm, "entity_npi", "left")
            .withColumn("zip", zip5(F.col("postal_code")))
            .withColumn("corroborated",
                        F.coalesce(F.col("zip") == F.col("dir_zip"), F.lit(False))))
    best = first_per_group(recs, ["entity_npi"], [
        F.col("corroborated").desc(), F.col("modified_date").desc_nulls_last(),
        F.col("address_line_1").asc(), F.col("zip").asc_nulls_last()])
    return best.select(F.col("entity_npi").alias("npi"),
                       F.trim("address_line_1").alias("address_line_1"),
                       F.col("zip").alias("postal_code"), "corroborated", "modified_date")


def best_license(licenses: DataFrame) -> DataFrame:
    """One active licence per entity: valid first, then latest update, expiry, number."""
    active = licenses.where(F.upper(F.trim("status")) == "ACTIVE").withColumn(
        "valid", F.upper(F.trim("record_state")) == "VALID")
    best = first_per_group(active, ["entity_npi"], [
        F.col("valid").desc_nulls_last(), F.col("status_update_time").desc_nulls_last(),
        F.col("expiration_date").desc_nulls_last(), F.col("number").asc_nulls_last()])
    return best.select("entity_npi", "entity_type", "type", "number", "status",
                       "expiration_date", "status_update_time")


def id_crosswalk(identifiers: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Map every identifier of an entity to the entity's displayed identifier.

    Manual overrides (entity_npi, displayed_id) win over the displayed flag;
    among several displayed ids the smallest is kept.
    """
    shown = (identifiers.where(F.col("is_displayed"))
             .groupBy("entity_npi").agg(F.min("id").alias("flag_id")))
    j = identifiers.join(shown, "entity_npi", "left")
    if overrides is not None:
        j = j.join(overrides.select("entity_npi", F.col("displayed_id").alias("manual_id")),
                   "entity_npi", "left")
    else:
        j = j.withColumn("manual_id", F.lit(None).cast("string"))
    target = F.coalesce("manual_id", "flag_id")
    return (j.where(target.isNotNull())
            .select("entity_npi", "entity_type", F.col("id").alias("secondary_id"),
                    target.alias("displayed_id"),
                    F.when(F.col("manual_id").isNotNull(), "OVERRIDE").otherwise("DISPLAYED")
                    .alias("mapping_source"))
            .distinct())


REGISTRY_JSON_SCHEMA = (
    "number string, taxonomies array<struct<code:string, desc:string, primary:boolean>>, "
    "addresses array<struct<address_purpose:string, address_1:string, city:string, "
    "state:string, postal_code:string>>")


def flatten_registry(records: DataFrame) -> DataFrame:
    """Flatten stored registry JSON: primary (else first) taxonomy, addresses, counts."""
    parsed = records.select("npi", F.from_json("json", REGISTRY_JSON_SCHEMA).alias("r"))
    taxes = F.coalesce(F.col("r.taxonomies"),
                       F.array().cast("array<struct<code:string,desc:string,primary:boolean>>"))
    addrs = F.col("r.addresses")
    primary_tax = F.coalesce(F.try_element_at(F.filter(taxes, lambda t: t["primary"]), F.lit(1)),
                             F.try_element_at(taxes, F.lit(1)))

    def purpose(name: str) -> Column:
        return F.try_element_at(F.filter(addrs, lambda a: F.upper(a["address_purpose"]) == name),
                                F.lit(1))

    loc, mail = purpose("LOCATION"), purpose("MAILING")
    return parsed.select(
        "npi", primary_tax["code"].alias("taxonomy_code"),
        primary_tax["desc"].alias("taxonomy_desc"),
        loc["address_1"].alias("location_address"), loc["postal_code"].alias("location_zip"),
        mail["address_1"].alias("mailing_address"), mail["postal_code"].alias("mailing_zip"),
        F.size(taxes).alias("taxonomy_count"),
        F.coalesce(F.size(addrs), F.lit(0)).alias("address_count"))


# DuckDB statement of provider ids found in claims, the directory or both.
_B = "CASE WHEN upper(trim({c})) IN ('', '-', 'UNKNOWN') THEN NULL ELSE trim({c}) END"
SOURCE_OVERLAP_SQL = f"""
WITH l AS (
  SELECT unnest(list_distinct([{_B.format(c='rendering_npi')}, {_B.format(c='referring_npi')},
                               {_B.format(c='billing_npi')}])) AS npi
  FROM medical_events
  UNION ALL
  SELECT unnest(list_distinct([{_B.format(c='prescriber_npi')},
                               {_B.format(c='pharmacy_npi')}]))
  FROM pharmacy_events
),
lc AS (SELECT npi, count(*) AS claim_rows FROM l GROUP BY npi),
rc AS (SELECT DISTINCT npi FROM providers)
SELECT coalesce(lc.npi, rc.npi) AS npi,
       CASE WHEN lc.npi IS NOT NULL AND rc.npi IS NOT NULL THEN 'BOTH'
            WHEN lc.npi IS NOT NULL THEN 'LEFT_ONLY' ELSE 'RIGHT_ONLY' END AS presence,
       coalesce(lc.claim_rows, 0) AS claim_rows
FROM lc FULL JOIN rc ON lc.npi = rc.npi
"""

# DuckDB statement of one name per requested provider id.
_NAME = "trim(regexp_replace(concat_ws(' ', trim(first_name), trim(last_name)), '\\s+', ' ', 'g'))"
STANDARDIZE_NAMES_SQL = f"""
WITH r AS (
  SELECT trim(entity_npi) AS en, {_NAME} AS name FROM change_requests
  WHERE object_type = 'OTX-0000-HCP' AND {_B.format(c='entity_npi')} IS NOT NULL
    AND ({_B.format(c='first_name')} IS NOT NULL OR {_B.format(c='last_name')} IS NOT NULL)
),
p AS (SELECT en, count(DISTINCT name) AS n, min(name) AS only_name FROM r GROUP BY en),
d AS (SELECT npi, {_NAME} AS dn FROM providers)
SELECT p.en AS entity_npi,
       CASE WHEN n = 1 THEN only_name WHEN d.npi IS NOT NULL THEN d.dn END AS name,
       CASE WHEN n = 1 THEN 'REQUEST' WHEN d.npi IS NOT NULL THEN 'DIRECTORY'
            ELSE 'CONFLICT' END AS source,
       n AS request_names
FROM p LEFT JOIN d ON d.npi = p.en
"""


_LINK_VERSIONS_CTE = """
v AS (
  SELECT * FROM (
    SELECT affiliation_id, trim(entity_npi) AS entity_npi, trim(parent_hco_npi) AS parent,
           status, modified_date,
           row_number() OVER (PARTITION BY affiliation_id
                              ORDER BY modified_date DESC, status_update_time DESC NULLS LAST,
                                       trim(parent_hco_npi), trim(entity_npi),
                                       status ASC NULLS LAST) AS rn
    FROM affiliations WHERE modified_date IS NOT NULL) WHERE rn = 1
),
cur AS (SELECT entity_npi, parent, modified_date FROM v WHERE upper(trim(status)) = 'ACTIVE')"""

# DuckDB statement of the primary organisation of individuals with active links.
PRIMARY_AFFILIATION_SQL = f"""
WITH {_LINK_VERSIONS_CTE},
w AS (SELECT npi, list_filter(regexp_split_to_array(upper(coalesce(primary_specialty, '')),
                                                     '[^A-Z]+'), lambda x: length(x) >= 4) AS w
      FROM providers),
pr AS (SELECT cur.*, coalesce(len(list_intersect(wi.w, wp.w)) > 0, false) AS mt
       FROM cur LEFT JOIN w wi ON wi.npi = cur.entity_npi LEFT JOIN w wp ON wp.npi = cur.parent),
per AS (SELECT entity_npi, count(DISTINCT parent) AS np,
               count(DISTINCT parent) FILTER (WHERE mt) AS nm, min(parent) AS only_p,
               min(parent) FILTER (WHERE mt) AS matched FROM pr GROUP BY 1),
lt AS (SELECT * FROM (SELECT entity_npi, parent, row_number() OVER (
         PARTITION BY entity_npi ORDER BY modified_date DESC, parent) AS rn FROM pr) WHERE rn = 1)
SELECT per.entity_npi AS npi,
       CASE WHEN np = 1 THEN only_p WHEN nm = 1 THEN matched ELSE lt.parent END AS hco_npi,
       CASE WHEN np = 1 THEN 'ONLY_LINK' WHEN nm = 1 THEN 'SPECIALTY_MATCH'
            ELSE 'LATEST_DATE' END AS reason
FROM per JOIN lt ON lt.entity_npi = per.entity_npi
WHERE per.entity_npi IN (SELECT npi FROM providers WHERE upper(trim(provider_type)) = 'INDIVIDUAL')
"""

# DuckDB statement of the affiliation spread histogram.
AFFILIATION_SPREAD_SQL = f"""
WITH {_LINK_VERSIONS_CTE},
terr AS ({ZIP_TERRITORY_ASSIGN_SQL}),
c2 AS (SELECT DISTINCT entity_npi, parent FROM cur WHERE entity_npi IN (
         SELECT npi FROM providers WHERE upper(trim(provider_type)) = 'INDIVIDUAL')),
per AS (SELECT entity_npi, count(DISTINCT parent) AS hcos,
               count(DISTINCT t.territory_id) AS territories
        FROM c2 LEFT JOIN terr t ON t.npi = c2.parent GROUP BY 1)
SELECT 'HCOS' AS measure, CASE WHEN hcos >= 4 THEN '4+' ELSE CAST(hcos AS VARCHAR) END AS band,
       count(*) AS providers FROM per GROUP BY 2
UNION ALL
SELECT 'TERRITORIES', CASE WHEN territories >= 4 THEN '4+' ELSE CAST(territories AS VARCHAR) END,
       count(*) FROM per GROUP BY 2
"""

# DuckDB statement of organisation families of treating sites.
EXPAND_CHILDREN_SQL = f"""
WITH org AS (SELECT npi, coalesce({_B.format(c='top_parent_npi')}, npi) AS top FROM providers
             WHERE upper(trim(provider_type)) = 'ORGANIZATION'),
tgt AS (SELECT DISTINCT {_B.format(c='billing_npi')} AS npi FROM medical_events
        WHERE {_B.format(c='patient_id')} IS NOT NULL
          AND service_date BETWEEN DATE '2020-08-01' AND DATE '2024-02-29'
          AND (coalesce(upper({_B.format(c='ndc11')}) IN ('72140011201', '72140011205',
                                                          '81766020101', '81766020110'), false)
               OR coalesce(upper({_B.format(c='procedure_code')}) = 'J3285', false)
               OR coalesce(upper({_B.format(c='procedure_code')}) = 'J3590'
                           AND service_date >= DATE '2023-06-01', false))),
tg AS (SELECT npi FROM tgt WHERE npi IS NOT NULL),
fam AS (SELECT DISTINCT top FROM org WHERE npi IN (SELECT npi FROM tg)),
sz AS (SELECT top, count(*) AS n FROM org GROUP BY top)
SELECT o.top AS top_parent_npi, o.npi, o.npi IN (SELECT npi FROM tg) AS is_target,
       sz.n AS child_count
FROM org o JOIN sz ON sz.top = o.top WHERE o.top IN (SELECT top FROM fam)
"""

# DuckDB statement of the pharmacist roster.
SPECIALTY_ROSTER_SQL = f"""
WITH ba AS ({BEST_AFFILIATION_SQL}), terr AS ({ZIP_TERRITORY_ASSIGN_SQL})
SELECT i.npi, i.first_name, i.last_name, i.primary_specialty, ba.hco_npi,
       trim(o.organization_name) AS hco_name,
       coalesce(CASE WHEN trim(o.provider_address) = '' THEN NULL ELSE trim(o.provider_address) END,
                trim(i.provider_address)) AS address,
       t.zip5
FROM providers i LEFT JOIN ba ON ba.npi = i.npi LEFT JOIN providers o ON o.npi = ba.hco_npi
LEFT JOIN terr t ON t.npi = i.npi
WHERE upper(trim(i.provider_type)) = 'INDIVIDUAL'
  AND (coalesce(upper(i.primary_specialty) LIKE '%PHARMACIST%', false)
       OR coalesce(upper(i.secondary_specialty) LIKE '%PHARMACIST%', false))
"""

# DuckDB statement of directory hits for requested person names.
PERSON_NAME_LOOKUP_SQL = f"""
WITH terr AS ({ZIP_TERRITORY_ASSIGN_SQL}),
r AS (SELECT DISTINCT l[1] AS first, l[len(l)] AS last, postal FROM (
        SELECT regexp_split_to_array(trim(concat_ws(' ', first_name, last_name)), ' +') AS l,
               trim(postal_code) AS postal
        FROM change_requests WHERE object_type = 'OTX-0000-HCP') WHERE postal IS NOT NULL),
d AS (SELECT p.npi, t.zip5 AS postal, upper(trim(p.first_name)) AS df,
             upper(trim(p.last_name)) AS dl
      FROM providers p JOIN terr t ON t.npi = p.npi
      WHERE upper(trim(p.provider_type)) = 'INDIVIDUAL'),
h AS (SELECT r.first, r.last, r.postal, d.npi,
             CASE WHEN coalesce(upper(r.first) = d.df, false)
                       AND coalesce(upper(r.last) = d.dl, false) THEN 3
                  WHEN coalesce(upper(r.last) = d.dl, false) THEN 2
                  WHEN coalesce(upper(r.first) = d.df, false) THEN 1 ELSE 0 END AS mr
      FROM r JOIN d ON d.postal = r.postal)
SELECT first, last, postal, npi, CAST(mr AS INTEGER) AS match_rank FROM (
  SELECT *, max(mr) OVER (PARTITION BY first, last, postal) AS top FROM h WHERE mr >= 1)
WHERE mr = top
"""

# DuckDB statement of the organisation hierarchy closure (recursive walk with
# the visited path, stopping at a root or at the first repeated node).
HCO_HIERARCHY_CLOSURE_SQL = f"""
WITH RECURSIVE org AS (
  SELECT npi, {_B.format(c='immediate_parent_npi')} AS p FROM providers
  WHERE upper(trim(provider_type)) = 'ORGANIZATION'
),
e AS (SELECT o.npi AS cur, o.p AS nxt FROM org o
      WHERE o.p IS NOT NULL AND o.p <> o.npi AND o.p IN (SELECT npi FROM org)),
walk(start, cur, path, stop) AS (
  SELECT npi, npi, [npi], false FROM org
  UNION ALL
  SELECT w.start, e.nxt, list_append(w.path, e.nxt), list_contains(w.path, e.nxt)
  FROM walk w JOIN e ON e.cur = w.cur WHERE NOT w.stop
)
SELECT start AS npi, cur AS root_npi, CAST(len(path) - 1 AS INTEGER) AS depth, false AS cycle
FROM walk w WHERE NOT stop AND NOT EXISTS (SELECT 1 FROM e WHERE e.cur = w.cur)
UNION ALL
SELECT start, list_min(path[list_position(path, cur):len(path) - 1]),
       CAST(len(path) - 2 AS INTEGER), true
FROM walk WHERE stop
"""
