"""Snapshot-history jobs against brute force over collected rows of the small data set."""

from __future__ import annotations

from collections import defaultdict

from regstack.operators import history
from regstack.plans import jobs
from regstack.plans.registry import Registry
from tests.builders import establishments
from regstack.operators import silver

KEY = ("cnpj_basico", "cnpj_ordem", "cnpj_dv")


def _per_key(est, attrs):
    """{key: {reference: set of attribute tuples}} from collected silver rows."""
    out = defaultdict(lambda: defaultdict(set))
    for r in est.select(*KEY, "reference", *attrs).collect():
        out[tuple(r[:3])][r.reference].add(tuple(r[4:]))
    return out


def test_relocation_chains_brute_force(spark, sf001):
    est = Registry(spark, sf001).establishments
    per_key = _per_key(est, ["uf", "codigo_municipio"])
    expected = {}
    for key, snaps in per_key.items():
        if any(len(v) > 1 for v in snaps.values()):
            continue  # conflicting copies within a snapshot: left open
        refs = sorted(snaps)
        seq = [next(iter(snaps[r])) for r in refs]
        cities, changes = [seq[0][1]], 0
        for (u0, c0), (u1, c1) in zip(seq, seq[1:]):
            differs = (u0 != u1 and None not in (u0, u1)) or (c0 != c1 and None not in (c0, c1))
            if differs:
                changes += 1
                cities.append(c1)
        if changes >= 2:
            expected[key] = (changes, cities)
    got = {tuple(r[:3]): (r.changes, list(r.cities)) for r in jobs.relocation_chains(spark, sf001).collect()}
    got = {k: v for k, v in got.items() if not any(len(s) > 1 for s in per_key[k].values())}
    assert got == expected


def test_status_history_brute_force(spark, sf001):
    est = Registry(spark, sf001).establishments
    attrs = ["codigo_situacao_cadastral", "uf", "codigo_municipio"]
    per_key = _per_key(est, attrs)
    refs = sorted({r for snaps in per_key.values() for r in snaps})
    expected = set()
    for key, snaps in per_key.items():
        if any(len(v) > 1 for v in snaps.values()):
            continue
        run = None
        for i, ref in enumerate(refs):
            if ref not in snaps:
                if run:
                    expected.add((*key, run[0], run[1], *run[2]))
                run = None
                continue
            v = next(iter(snaps[ref]))
            if run and run[2] == v:
                run = (run[0], ref, v)
            else:
                if run:
                    expected.add((*key, run[0], run[1], *run[2]))
                run = (ref, ref, v)
        if run:
            expected.add((*key, run[0], run[1], *run[2]))
    got = set()
    for r in jobs.establishment_status_history(spark, sf001).collect():
        key = tuple(r[:3])
        if any(len(v) > 1 for v in per_key[key].values()):
            continue
        assert r.is_current == (r.valid_to == refs[-1])
        got.add((*key, r.valid_from, r.valid_to, r.codigo_situacao_cadastral, r.uf, r.codigo_municipio))
    assert got == expected


def test_gap_breaks_a_run_and_merge_is_idempotent(spark):
    def row(ref, status):
        return {"cnpj_basico": "1", "cnpj_ordem": "1", "cnpj_dv": "1", "uf": "SP", "codigo_municipio": "1",
                "codigo_situacao_cadastral": status, "reference": ref}

    bronze = establishments(spark, [row("2024-01", "02"), row("2024-02", "02"), row("2024-04", "02"),
                                    row("2024-03", None).copy() | {"cnpj_basico": "2"}])
    est = silver.silver_establishments(bronze)
    runs = sorted((r.valid_from, r.valid_to) for r in history.status_history(est).where("cnpj_basico = '1'").collect())
    assert runs == [("2024-01", "2024-02"), ("2024-04", "2024-04")]
    first = history.snapshot_state(est, "2024-04")
    merged = history.merge_current(history.merge_current(history.snapshot_state(est, "2024-01"), first), first)
    merged = history.merge_current(merged, history.snapshot_state(est, "2024-02"))
    r = merged.where("cnpj_basico = '1'").collect()
    assert len(r) == 1 and (r[0].first_reference, r[0].last_reference) == ("2024-01", "2024-04")


def test_odd_rows_run_every_read_only_job(spark, odd):
    names = [
        "status_by_snapshot_and_state", "status_transitions", "new_and_missing_establishments",
        "establishment_status_history", "late_arrivals", "relocation_chains", "closures_by_month",
        "cohort_survival", "activity_mix_by_city", "profile_bronze_columns", "duplicate_establishment_keys",
        "implausible_dates", "reconcile_facts", "top_state_flows", "top_city_flows", "labelled_moves_fact",
        "openings_with_calendar", "capital_by_legal_nature", "typed_companies",
    ]
    for name in names:
        getattr(jobs, name)(spark, odd).collect()
    reconcile = jobs.reconcile_facts(spark, odd).collect()
    assert all(r.openings == r.joined_rows for r in reconcile)
