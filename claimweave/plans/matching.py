"""Entity resolution between distributor accounts and directory organisations.

Names and addresses are normalised with built-in expressions; candidates
come only from equi-joins on a blocking key (same ZIP, same name prefix or
same first token), never from a cross product.  Edit-distance similarity is
the built-in ``levenshtein``; the token ratios run as Arrow-batched pandas
UDFs on the candidate pairs only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimweave.functions.similarity import (edit_similarity, token_set_ratio_udf)
from claimweave.functions.text import normalize_text, zip5
from claimweave.operators.picks import first_per_group, top_k_per_group
from claimweave.plans.attribution import is_individual, is_organization

LEFT_KEY = ["account_id", "name_raw", "address_raw", "zip_raw"]

# Keyword dictionary for tagging organisation names (alias: tag), in priority order.
KEYWORD_ALIASES = (
    ("SPECIALTY PHARMACY", "Specialty pharmacy"), ("CHILDRENS HOSPITAL", "Pediatric hospital"),
    ("MEDICAL CENTER", "Medical center"), ("HEALTH SYSTEM", "Health system"),
    ("HOSPITAL", "Hospital"), ("CLINIC", "Clinic"), ("PHARMACY", "Pharmacy"),
    ("INFUSION", "Infusion"), ("LABORATORIES", "Laboratory"),
)


def normalize_names(providers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Matching forms of directory organisations and distributor accounts."""
    prov = providers.where(is_organization()).select(
        F.lit("PROVIDER").alias("source"), F.col("npi").alias("id"),
        F.col("organization_name").alias("name_raw"),
        F.col("provider_address").alias("address_raw"), F.col("provider_zip").alias("zip_raw"))
    acct = shipments.select(
        F.lit("ACCOUNT").alias("source"), F.col("account_id").alias("id"),
        F.col("facility_name").alias("name_raw"), F.col("facility_address").alias("address_raw"),
        F.col("facility_zip").alias("zip_raw")).distinct()
    rows = prov.unionByName(acct)
    return rows.select("*", normalize_text(F.col("name_raw")).alias("name_norm"),
                       normalize_text(F.col("address_raw")).alias("address_norm"),
                       zip5(F.col("zip_raw")).alias("zip5"))


def _sides(names: DataFrame):
    left = names.where(F.col("source") == "ACCOUNT").select(
        F.col("id").alias("account_id"), "name_raw", "address_raw", "zip_raw",
        F.col("name_norm").alias("l_name"), F.col("address_norm").alias("l_addr"),
        F.col("zip5").alias("l_zip"))
    right = names.where(F.col("source") == "PROVIDER").select(
        F.col("id").alias("npi"), F.col("name_norm").alias("r_name"),
        F.col("address_norm").alias("r_addr"), F.col("zip5").alias("r_zip"))
    return left, right


def keyword_tag_all(names: DataFrame) -> DataFrame:
    """Every dictionary alias contained in each distinct normalised name."""
    distinct = names.where(F.col("name_norm") != "").select("name_norm").distinct()
    aliases = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(a).alias("alias"),
                                 F.lit(t).alias("tag"))
                        for i, (a, t) in enumerate(KEYWORD_ALIASES)])
    hits = F.filter(aliases, lambda x: F.col("name_norm").contains(x["alias"]))
    return distinct.select("name_norm", F.explode(hits).alias("h")) \
        .select("name_norm", "h.alias", "h.tag")


def keyword_tag_best(names: DataFrame) -> DataFrame:
    """Longest whole-word alias of each normalised name, first listed on ties."""
    distinct = names.where(F.col("name_norm") != "").select("name_norm").distinct()
    aliases = F.array(*[F.struct((-F.lit(len(a))).alias("neg_len"), F.lit(i).alias("pos"),
                                 F.lit(a).alias("alias"), F.lit(t).alias("tag"))
                        for i, (a, t) in enumerate(KEYWORD_ALIASES)])
    padded = F.concat(F.lit(" "), F.col("name_norm"), F.lit(" "))
    hits = F.filter(aliases, lambda x: padded.contains(F.concat(F.lit(" "), x["alias"],
                                                                F.lit(" "))))
    best = F.array_min(hits)
    return distinct.select("name_norm", best["alias"].alias("alias"), best["tag"].alias("tag"))


def _edit_candidates(names: DataFrame, prefix_block: bool) -> DataFrame:
    left, right = _sides(names)
    by_zip = left.where(F.col("l_zip").isNotNull()).join(
        right, left["l_zip"] == right["r_zip"])
    if not prefix_block:
        return by_zip
    lp = left.where(F.length("l_name") >= 6).withColumn("blk", F.substring("l_name", 1, 6))
    rp = right.where(F.length("r_name") >= 6).withColumn("blk", F.substring("r_name", 1, 6))
    by_prefix = lp.join(rp, "blk").drop("blk")
    return by_zip.unionByName(by_prefix).distinct()


def edit_distance_match(names: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Best directory organisation per account by weighted edit similarity (> threshold)."""
    cand = _edit_candidates(names, prefix_block=True)
    zip_eq = F.when(F.col("l_zip").isNotNull() & (F.col("l_zip") == F.col("r_zip")), 1.0) \
        .otherwise(0.0)
    scored = cand.withColumn(
        "score", 0.5 * edit_similarity("l_name", "r_name")
        + 0.3 * edit_similarity("l_addr", "r_addr") + 0.2 * zip_eq)
    best = first_per_group(scored, LEFT_KEY, [F.col("score").desc(), F.col("npi").asc()])
    return best.where(F.col("score") > threshold).select(*LEFT_KEY, "npi", "score")


def match_shortlist(names: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best same-ZIP organisations per account by name, then address, similarity."""
    cand = _edit_candidates(names, prefix_block=False).select(
        *LEFT_KEY, "npi", edit_similarity("l_name", "r_name").alias("name_sim"),
        edit_similarity("l_addr", "r_addr").alias("address_sim"))
    top = top_k_per_group(cand, LEFT_KEY, [F.col("name_sim").desc(),
                                           F.col("address_sim").desc(), F.col("npi").asc()], k)
    return top.select(*LEFT_KEY, F.col("rank").cast("int"), "npi", "name_sim", "address_sim")


def token_match_blocked(names: DataFrame, threshold: float = 85.0,
                        weights: tuple[float, float] = (0.6, 0.4)) -> DataFrame:
    """Best same-ZIP organisation per account by weighted token-set ratio (>= threshold)."""
    cand = _edit_candidates(names, prefix_block=False)
    scored = cand.select(*LEFT_KEY, "npi",
                         token_set_ratio_udf("l_name", "r_name").alias("name_score"),
                         token_set_ratio_udf("l_addr", "r_addr").alias("address_score"))
    scored = scored.withColumn("score", weights[0] * F.col("name_score")
                               + weights[1] * F.col("address_score"))
    best = first_per_group(scored, LEFT_KEY, [F.col("score").desc(), F.col("npi").asc()])
    return best.where(F.col("score") >= threshold).select(
        *LEFT_KEY, "npi", "name_score", "address_score", "score")


def _first_token(col: str) -> F.Column:
    return F.split(F.col(col), " ").getItem(0)


def token_match_rerank(names: DataFrame, k: int = 5, threshold: float = 85.0) -> DataFrame:
    """Shortlist by name among same-first-token organisations, rescore with address."""
    accounts = names.where(F.col("source") == "ACCOUNT")
    pairs = accounts.select(F.col("name_norm").alias("l_name"),
                            F.col("address_norm").alias("l_addr")).distinct()
    right = names.where(F.col("source") == "PROVIDER").select(
        F.col("id").alias("npi"), F.col("name_norm").alias("r_name"),
        F.col("address_norm").alias("r_addr"))
    cand = (pairs.where(F.col("l_name") != "").withColumn("tok", _first_token("l_name"))
            .join(right.where(F.col("r_name") != "").withColumn("tok", _first_token("r_name")),
                  "tok"))
    scored = cand.withColumn("name_score", token_set_ratio_udf("l_name", "r_name"))
    short = top_k_per_group(scored, ["l_name", "l_addr"],
                            [F.col("name_score").desc(), F.col("npi").asc()], k)
    rescored = short.withColumn("score", 0.65 * F.col("name_score")
                                + 0.35 * token_set_ratio_udf("l_addr", "r_addr"))
    best = first_per_group(rescored, ["l_name", "l_addr"],
                           [F.col("score").desc(), F.col("npi").asc()])
    accepted = best.where(F.col("score") >= threshold).select(
        F.col("l_name").alias("name_norm"), F.col("l_addr").alias("address_norm"), "npi",
        "score")
    back = accounts.select(F.col("id").alias("account_id"), "name_norm", "address_norm") \
        .distinct()
    return back.join(accepted, ["name_norm", "address_norm"]).select(
        "account_id", "name_norm", "address_norm", "npi", "score")


def canonical_lookup(shipments: DataFrame, names: DataFrame, threshold: float = 85.0,
                     one_to_one: bool = True) -> DataFrame:
    """Collapse equal normalised account names to their modal spelling and id, then match."""
    rows = shipments.select("facility_name", "account_id",
                            normalize_text(F.col("facility_name")).alias("name_norm")) \
        .where(F.col("name_norm") != "")

    def mode(col: str, out: str) -> DataFrame:
        counts = rows.groupBy("name_norm", col).agg(F.count("*").alias("n"))
        best = first_per_group(counts, ["name_norm"], [F.col("n").desc(), F.col(col).asc()])
        return best.select("name_norm", F.col(col).alias(out))

    canon = mode("facility_name", "canonical_name").join(mode("account_id", "account_id"),
                                                          "name_norm")
    right = names.where(F.col("source") == "PROVIDER").where(F.col("name_norm") != "").select(
        F.col("id").alias("npi"), F.col("name_norm").alias("r_name"))
    cand = (canon.withColumn("tok", _first_token("name_norm"))
            .join(right.withColumn("tok", _first_token("r_name")), "tok")
            .withColumn("score", token_set_ratio_udf("name_norm", "r_name")))
    best = first_per_group(cand, ["name_norm"], [F.col("score").desc(), F.col("npi").asc()])
    kept = best.where(F.col("score") >= threshold)
    if one_to_one:
        kept = first_per_group(kept, ["npi"], [F.col("score").desc(), F.col("name_norm").asc()])
    return kept.select("name_norm", "canonical_name", "account_id", "npi", "score")


def person_name_lookup(change_requests: DataFrame, providers: DataFrame,
                       territory: DataFrame) -> DataFrame:
    """Directory individuals for requested person names, ranked both > last > first."""
    full = F.trim(F.concat_ws(" ", F.col("first_name"), F.col("last_name")))
    toks = F.split(full, " +")
    reqs = (change_requests.where(F.col("object_type") == "OTX-0000-HCP")
            .select(F.get(toks, 0).alias("first"),
                    F.get(toks, F.size(toks) - 1).alias("last"),
                    F.trim("postal_code").alias("postal"))
            .where(F.col("postal").isNotNull()).distinct())
    directory = (providers.where(is_individual())
                 .join(territory.select("npi", "zip5"), "npi")
                 .select("npi", F.col("zip5").alias("postal"),
                         F.upper(F.trim("first_name")).alias("df"),
                         F.upper(F.trim("last_name")).alias("dl")))
    j = reqs.join(directory, "postal")
    fe = F.coalesce(F.upper(F.col("first")) == F.col("df"), F.lit(False))
    le = F.coalesce(F.upper(F.col("last")) == F.col("dl"), F.lit(False))
    ranked = j.select("first", "last", "postal", "npi",
                      F.when(fe & le, 3).when(le, 2).when(fe, 1).otherwise(0).alias("match_rank"))
    hits = ranked.where(F.col("match_rank") >= 1)
    best = hits.groupBy("first", "last", "postal").agg(F.max("match_rank").alias("top"))
    return (hits.join(best, ["first", "last", "postal"])
            .where(F.col("match_rank") == F.col("top"))
            .select("first", "last", "postal", "npi", F.col("match_rank").cast("int")))


def near_duplicates(names: DataFrame, max_edits: int = 3) -> DataFrame:
    """Directory organisations at one address whose names differ by <= max_edits edits.

    Candidates are blocked on the normalised address; pairs whose lengths
    differ by more than ``max_edits`` cannot qualify and are dropped before
    the edit distance is computed.
    """
    orgs = names.where((F.col("source") == "PROVIDER") & (F.col("name_norm") != "")
                       & (F.col("address_norm") != "")).select(
        F.col("id").alias("npi"), "name_norm", "address_norm")
    a = orgs.select(F.col("npi").alias("npi_a"), F.col("name_norm").alias("name_a"),
                    "address_norm")
    b = orgs.select(F.col("npi").alias("npi_b"), F.col("name_norm").alias("name_b"),
                    "address_norm")
    pairs = (a.join(b, "address_norm")
             .where((F.col("npi_a") < F.col("npi_b")) & (F.col("name_a") != F.col("name_b"))
                    & (F.abs(F.length("name_a") - F.length("name_b")) <= max_edits)))
    return (pairs.withColumn("distance", F.levenshtein("name_a", "name_b"))
            .where(F.col("distance") <= max_edits)
            .select("npi_a", "npi_b", "name_a", "name_b", F.col("distance").cast("int")))


def _normalize_sql(col: str) -> str:
    from claimweave.functions.text import ABBREVIATIONS, LEGAL_SUFFIXES, UNIT_WORDS
    legal = ", ".join(f"'{x}'" for x in LEGAL_SUFFIXES)
    units = ", ".join(f"'{x}'" for x in UNIT_WORDS)
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in ABBREVIATIONS.items())
    t = (f"regexp_replace(regexp_replace(regexp_replace(upper(strip_accents(coalesce({col}, ''))), "
         f"'&', ' AND ', 'g'), '[''’`]', '', 'g'), '[^A-Z0-9]', ' ', 'g')")
    toks = f"list_filter(regexp_split_to_array(trim({t}), ' +'), lambda x: x <> '')"
    toks = f"list_filter({toks}, lambda x: NOT list_contains([{legal}], x))"
    kept = (f"list_filter(t2, lambda x, i: NOT list_contains([{units}], x) AND NOT "
            f"(i > 1 AND list_contains([{units}], t2[i - 1])))")
    return (f"(SELECT array_to_string(list_transform({kept}, lambda x: CASE x {cases} "
            f"ELSE x END), ' ') FROM (SELECT {toks} AS t2))")


def _matching_sqls():
    from claimweave.plans.master import _ZIP5
    norm = f"""
SELECT source, id, name_raw, address_raw, zip_raw, {_normalize_sql('name_raw')} AS name_norm,
       {_normalize_sql('address_raw')} AS address_norm, {_ZIP5.format(c='zip_raw')} AS zip5
FROM (SELECT 'PROVIDER' AS source, npi AS id, organization_name AS name_raw,
             provider_address AS address_raw, provider_zip AS zip_raw FROM providers
      WHERE upper(trim(provider_type)) = 'ORGANIZATION'
      UNION
      SELECT 'ACCOUNT', account_id, facility_name, facility_address, facility_zip FROM shipments)
"""
    aliases = ", ".join(f"({i}, '{a}', '{t}')" for i, (a, t) in enumerate(KEYWORD_ALIASES))
    head = f"WITH n AS ({norm}),\nal(pos, alias, tag) AS (VALUES {aliases}),\n" \
           "nm AS (SELECT DISTINCT name_norm FROM n WHERE name_norm <> '')"
    tag_all = head + """
SELECT nm.name_norm, al.alias, al.tag FROM nm JOIN al ON contains(nm.name_norm, al.alias)
"""
    tag_best = head + """,
h AS (SELECT nm.name_norm, al.*, row_number() OVER (PARTITION BY nm.name_norm
                                ORDER BY length(al.alias) DESC, al.pos) AS rn
      FROM nm JOIN al ON contains(' ' || nm.name_norm || ' ', ' ' || al.alias || ' '))
SELECT nm.name_norm, h.alias, h.tag FROM nm LEFT JOIN h ON h.name_norm = nm.name_norm AND h.rn = 1
"""
    sim = ("CASE WHEN greatest(length({a}), length({b})) = 0 THEN 0.0 ELSE "
           "1.0 - levenshtein({a}, {b}) / greatest(length({a}), length({b})) END")
    sides = f"""WITH n AS ({norm}),
l AS (SELECT id AS account_id, name_raw, address_raw, zip_raw, name_norm AS l_name,
             address_norm AS l_addr, zip5 AS l_zip FROM n WHERE source = 'ACCOUNT'),
r AS (SELECT id AS npi, name_norm AS r_name, address_norm AS r_addr, zip5 AS r_zip FROM n
      WHERE source = 'PROVIDER')"""
    key = "account_id, name_raw, address_raw, zip_raw"
    edit = sides + f""",
cand AS (SELECT * FROM l JOIN r ON l.l_zip = r.r_zip
         UNION
         SELECT * FROM l JOIN r ON length(l.l_name) >= 6 AND length(r.r_name) >= 6
                               AND substr(l.l_name, 1, 6) = substr(r.r_name, 1, 6)),
s AS (SELECT *, 0.5 * ({sim.format(a='l_name', b='r_name')})
                + 0.3 * ({sim.format(a='l_addr', b='r_addr')})
                + 0.2 * (CASE WHEN l_zip IS NOT NULL AND l_zip = r_zip THEN 1.0 ELSE 0.0 END)
                AS score FROM cand)
SELECT {key}, npi, score FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY score DESC, npi) AS rn FROM s)
WHERE rn = 1 AND score > 0.7
"""
    short = sides + f""",
s AS (SELECT {key}, npi, {sim.format(a='l_name', b='r_name')} AS name_sim,
             {sim.format(a='l_addr', b='r_addr')} AS address_sim
      FROM l JOIN r ON l.l_zip = r.r_zip)
SELECT {key}, CAST(rk AS INTEGER) AS rank, npi, name_sim, address_sim FROM (
  SELECT *, row_number() OVER (PARTITION BY {key}
                               ORDER BY name_sim DESC, address_sim DESC, npi) AS rk FROM s)
WHERE rk <= 3
"""
    near = f"""WITH n AS ({norm}),
o AS (SELECT id AS npi, name_norm, address_norm FROM n
      WHERE source = 'PROVIDER' AND name_norm <> '' AND address_norm <> '')
SELECT a.npi AS npi_a, b.npi AS npi_b, a.name_norm AS name_a, b.name_norm AS name_b,
       CAST(levenshtein(a.name_norm, b.name_norm) AS INTEGER) AS distance
FROM o a JOIN o b ON a.address_norm = b.address_norm AND a.npi < b.npi
WHERE a.name_norm <> b.name_norm AND levenshtein(a.name_norm, b.name_norm) <= 3
"""
    return norm, tag_all, tag_best, edit, short, near


# DuckDB statements of name normalisation and the edit-distance matching reports.
(NORMALIZE_NAMES_SQL, KEYWORD_TAG_ALL_SQL, KEYWORD_TAG_BEST_SQL, EDIT_DISTANCE_MATCH_SQL,
 MATCH_SHORTLIST_SQL, NEAR_DUPLICATES_SQL) = _matching_sqls()
