"""Provider peer groups: mix vectors and billing against brute-force answers."""

from __future__ import annotations

from collections import Counter, defaultdict

from claimwise import jobs
from claimwise.plans import peers


def term_counts(lines):
    counts = defaultdict(Counter)
    for r in lines:
        if r["provider_key"] is None:
            continue
        dx = r["diagnosis_code"]
        counts[r["provider_key"]]["cpt:" + (r["cpt_code"] if r["cpt_code"] is not None else "?")] += 1
        counts[r["provider_key"]]["dx:" + (dx.strip(" ").upper() if dx is not None else "?")] += 1
    return counts


def test_mix_vectors_are_term_shares(spark, sf_small):
    lines = jobs.model(spark, sf_small)["claim_lines"]
    counts = term_counts(lines.collect())
    terms = sorted({t for c in counts.values() for t in c})
    got = {r["provider_key"]: r["features"].toArray().tolist()
           for r in peers.mix_vectors(peers.mix_terms(lines.where("provider_key is not null"))).collect()}
    assert set(got) == set(counts)
    for provider, c in counts.items():
        total = sum(c.values())
        assert got[provider] == [c[t] / total for t in terms]


def test_peer_groups_cover_every_provider_once(spark, sf_small):
    lines = jobs.model(spark, sf_small)["claim_lines"].collect()
    billed = defaultdict(lambda: [0, 0])
    for r in lines:
        if r["provider_key"] is not None:
            billed[r["provider_key"]][0] += 1
            billed[r["provider_key"]][1] += r["billed_amount"]
    rows = jobs.provider_peer_groups(spark, sf_small).collect()
    assert sorted(r["provider_id"] for r in rows) == sorted(billed)
    sizes = Counter(r["peer_group"] for r in rows)
    by_mix = {}
    counts = term_counts(lines)
    for r in rows:
        assert [r["claim_lines"], r["total_billed"]] == billed[r["provider_id"]]
        assert r["peer_providers"] == sizes[r["peer_group"]]
        assert 0 <= r["peer_group"] < peers.DEFAULT_GROUPS
        total = sum(counts[r["provider_id"]].values())
        mix = frozenset((t, n / total) for t, n in counts[r["provider_id"]].items())
        assert by_mix.setdefault(mix, r["peer_group"]) == r["peer_group"]


def test_claims_are_joined_to_their_visits_once(spark, sf_small):
    files = jobs.provider_peer_groups(spark, sf_small).inputFiles()
    assert not [f for f in files if "claims_raw" in f or "encounters_raw" in f]
