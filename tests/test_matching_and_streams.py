"""Scorers against brute force, k-means laws, and stream restart behaviour."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimweave import jobs
from claimweave.functions.similarity import lcs_length, token_set_ratio
from claimweave.plans import comorbidity
from claimweave.streaming import change_lines


def lcs_brute(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ABC D", max_size=12), st.text(alphabet="ABC D", max_size=12))
def test_bit_parallel_lcs_matches_dynamic_programming(a, b):
    assert lcs_length(a, b) == lcs_brute(a, b)


def test_token_set_ratio_properties():
    assert token_set_ratio("MERCY HOSPITAL", "MERCY HOSPITAL NORTH") == 100.0
    assert token_set_ratio("", "X") == 0.0
    assert token_set_ratio(None, "X") == 0.0
    assert 0.0 < token_set_ratio("ALPHA CLINIC", "ALPHA CLINC") < 100.0


def test_kmeans_assignment_obeys_nearest_centroid_law(spark, sf):
    ws_matrix = jobs._matrix(jobs._ws(spark, sf))
    conds = comorbidity.condition_list(jobs._ws(spark, sf).t.code_map)
    assign = comorbidity.kmeans_assign(spark, ws_matrix, conds, 4)
    vecs = {r["patient_id"]: [r["flags"][c] for c in conds]
            for r in ws_matrix.where("total >= 1").collect()}
    labels = {r["patient_id"]: r["cluster"] for r in assign.collect()}
    assert set(labels) == set(vecs) and set(labels.values()) <= {0, 1, 2, 3}
    cents = {}
    for k in set(labels.values()):
        members = [vecs[p] for p, c in labels.items() if c == k]
        cents[k] = [sum(col) / len(members) for col in zip(*members)]
    for p, x in vecs.items():
        dist = {k: sum((a - b) ** 2 for a, b in zip(x, c)) for k, c in cents.items()}
        assert dist[labels[p]] <= min(dist.values()) + 1e-9


def test_previous_value_hot_key_spans_partitions(spark):
    from claimweave.operators.ordered import previous_value
    # Invented counter readings: one key with most rows, a null key and a null value.
    rows = [(i, "hot", float(i % 7) if i != 50 else None) for i in range(300)]
    rows += [(1000 + i, "cold", float(i)) for i in range(5)]
    rows += [(2000 + i, None, float(i)) for i in range(3)]
    df = spark.createDataFrame(rows, "ord long, k string, v double")
    got = {r["ord"]: r["p"] for r in
           previous_value(df, ["k"], ["ord"], "v", "p", num_partitions=16).collect()}
    expected = {}
    for key in ("hot", "cold", None):
        seq = sorted((o, v) for o, k, v in rows if k == key)
        for i, (o, _) in enumerate(seq):
            expected[o] = seq[i - 1][1] if i else None
    assert got == expected


def test_token_match_blocked_equals_brute_force(spark):
    from claimweave.plans import matching
    # Invented accounts and organisations (already normalised), with a null ZIP.
    rows = [("ACCOUNT", "A1", "Mercy Hosp", "1 Main", "02115", "MERCY HOSPITAL", "1 MAIN", "02115"),
            ("ACCOUNT", "A2", "St Jude", "9 Oak", "10001", "STREET JUDE", "9 OAK", "10001"),
            ("ACCOUNT", "A3", "Nowhere", "", None, "NOWHERE", "", None),
            ("PROVIDER", "P1", "x", "x", "x", "MERCY HOSPITAL NORTH", "1 MAIN STREET", "02115"),
            ("PROVIDER", "P2", "x", "x", "x", "MERCY CLINIC", "1 MAIN", "02115"),
            ("PROVIDER", "P3", "x", "x", "x", "STREET JUDE CHILDRENS", "9 OAK", "10001"),
            ("PROVIDER", "P4", "x", "x", "x", "NOWHERE", "", None)]
    cols = "source string, id string, name_raw string, address_raw string, zip_raw string, " \
           "name_norm string, address_norm string, zip5 string"
    names = spark.createDataFrame(rows, cols)
    got = {r["account_id"]: (r["npi"], round(r["score"], 6))
           for r in matching.token_match_blocked(names).collect()}
    expected = {}
    for a in [r for r in rows if r[0] == "ACCOUNT"]:
        best = None
        for p in [r for r in rows if r[0] == "PROVIDER"]:
            if a[7] is None or a[7] != p[7]:
                continue
            score = 0.6 * token_set_ratio(a[5], p[5]) + 0.4 * token_set_ratio(a[6], p[6])
            if best is None or (score, -ord(p[1][1])) > (best[1], -ord(best[0][1])):
                best = (p[1], score)
        if best and best[1] >= 85:
            expected[a[1]] = (best[0], round(best[1], 6))
    assert got == expected


def test_token_match_rerank_equals_brute_force(spark):
    from claimweave.plans import matching
    # Invented names: one account name shared by two account ids, six candidates.
    rows = [("ACCOUNT", "A1", "n", "a", "z", "MERCY HOSPITAL", "1 MAIN", None),
            ("ACCOUNT", "A2", "n", "a", "z", "MERCY HOSPITAL", "1 MAIN", None),
            ("ACCOUNT", "A3", "n", "a", "z", "OAK CLINIC", "9 OAK", None)]
    rows += [("PROVIDER", f"P{i}", "n", "a", "z", name, addr, None) for i, (name, addr) in
             enumerate([("MERCY HOSPITAL", "2 ELM"), ("MERCY HOSPITAL NORTH", "1 MAIN"),
                        ("MERCY CLINIC", "1 MAIN"), ("MERCY HEALTH", "1 MAIN"),
                        ("MERCY HOSPITAL EAST", "1 MAIN STREET"), ("MERCY", "1 MAIN"),
                        ("OAK CLINIC", "7 PINE")])]
    cols = "source string, id string, name_raw string, address_raw string, zip_raw string, " \
           "name_norm string, address_norm string, zip5 string"
    got = {(r["account_id"], r["npi"], round(r["score"], 6)) for r in
           matching.token_match_rerank(spark.createDataFrame(rows, cols)).collect()}
    provs = [r for r in rows if r[0] == "PROVIDER"]
    expected = set()
    for acct, name, addr in {(r[1], r[5], r[6]) for r in rows if r[0] == "ACCOUNT"}:
        cands = [p for p in provs if p[5].split(" ")[0] == name.split(" ")[0]]
        short = sorted(cands, key=lambda p: (-token_set_ratio(name, p[5]), p[1]))[:5]
        scored = sorted(((0.65 * token_set_ratio(name, p[5])
                          + 0.35 * token_set_ratio(addr, p[6]), p[1]) for p in short),
                        key=lambda t: (-t[0], t[1]))
        if scored and scored[0][0] >= 85:
            expected.add((acct, scored[0][1], round(scored[0][0], 6)))
    assert got == expected


def test_canonical_lookup_equals_brute_force(spark):
    from collections import Counter

    from claimweave.plans import matching
    # Invented account spellings; each upper-cases to its normalised form.
    ships = [("Mercy Hospital", "A1"), ("MERCY HOSPITAL", "A1"), ("Mercy Hospital", "A2"),
             ("Mercy Hospital North", "A3"), ("Oak Clinic", "A4"), ("OAK CLINIC", "A5"),
             ("Oak Clinic", "A5"), ("Pine Labs", "A6")]
    provs = [("P1", "MERCY HOSPITAL"), ("P2", "OAK CLINIC"), ("P3", "PINE LABORATORIES")]
    shipments = spark.createDataFrame(ships, "facility_name string, account_id string")
    rows = [("PROVIDER", npi, "n", "a", "z", name, "", None) for npi, name in provs]
    cols = "source string, id string, name_raw string, address_raw string, zip_raw string, " \
           "name_norm string, address_norm string, zip5 string"
    got = {(r["name_norm"], r["canonical_name"], r["account_id"], r["npi"], round(r["score"], 6))
           for r in matching.canonical_lookup(shipments,
                                              spark.createDataFrame(rows, cols)).collect()}

    def norm(s):
        return s.upper().replace("LABS", "LABORATORIES")

    groups = {}
    for name, acct in ships:
        groups.setdefault(norm(name), []).append((name, acct))

    def mode(values):
        counts = Counter(values)
        return sorted(counts, key=lambda v: (-counts[v], v))[0]

    best = {}
    for key, members in groups.items():
        cands = [(token_set_ratio(key, pn), npi) for npi, pn in provs
                 if pn.split(" ")[0] == key.split(" ")[0]]
        if not cands:
            continue
        score, npi = sorted(cands, key=lambda t: (-t[0], t[1]))[0]
        if score >= 85:
            best[key] = (mode([m[0] for m in members]), mode([m[1] for m in members]), npi, score)
    expected = set()
    for key, (canon, acct, npi, score) in best.items():
        rivals = [(s, k) for k, (_, _, n, s) in best.items() if n == npi]
        if sorted(rivals, key=lambda t: (-t[0], t[1]))[0][1] == key:
            expected.add((key, canon, acct, npi, round(score, 6)))
    assert got == expected
