"""Source shares of the mix, and fingerprints of edited texts."""

from __future__ import annotations

from collections import defaultdict

from strata.llm.fingerprints import document_fingerprints, edited_fingerprints, fingerprint, likeness
from strata.llm.mixing import mix_sources
from tests.llm.texts import ODD, corpus, words


def expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Raise a common level by small steps of what is left until all is given away."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values())
    while left > 1e-6:
        rising = [name for name in names if target[name] < 2 * sizes[name]]
        total = sum(weight[name] for name in rising)
        step = min(left / total, min((2 * sizes[name] - target[name]) / weight[name] for name in rising))
        for name in rising:
            target[name] = 2 * sizes[name] if step * weight[name] >= 2 * sizes[name] - target[name] - 1e-9 else target[name] + step * weight[name]
        left -= step * total
    return target


def test_sources_come_near_their_targets(spark):
    sources = ["b", "b", "b", "a", None, "c", "ä", "b"]
    texts = [" ".join(words(i, 5 + i % 40)) for i in range(800)] + ODD
    owners = [sources[i % len(sources)] for i in range(len(texts))]
    docs = corpus(spark, texts, owners)
    rows = mix_sources(docs).collect()
    assert len(rows) == len(texts)
    for split in [docs.repartition(7), docs.orderBy("text", "doc_id").coalesce(1)]:
        assert sorted(map(str, rows)) == sorted(map(str, mix_sources(split).collect()))
    taken, sizes = defaultdict(int), defaultdict(int)
    for row in rows:
        assert 0 <= row.copies <= 2
        taken[row.source] += row.size * row.copies
        sizes[row.source] += row.size
    targets = expected_targets(sizes)
    for row in rows:
        assert abs(row.target - targets[row.source]) < 1e-3 and row.source_size == sizes[row.source]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 50
    assert mix_sources(corpus(spark, [])).count() == 0
    assert [row.copies for row in mix_sources(corpus(spark, ["", None])).collect()] == [0, 0]


def test_fingerprints_survive_edits(spark, tmp_path):
    texts = [" ".join(words(seed, 300)) for seed in range(30)] + ODD + [" ".join(words(3, 300))]
    corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {row.doc_id: row for row in edited_fingerprints(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts) and rows[3].fingerprint == rows[36].fingerprint
    import hashlib

    for number, text in enumerate(texts):
        own, following = text or "", texts[number - 1] or ""  # from the first document on to the last
        cut = len(own) // 3
        edited = own[: len(own) - cut] + following[:cut]
        assert rows[number].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[number].near_edited == likeness(fingerprint(own.encode()), fingerprint(edited.encode()))
    assert all(rows[i].near_edited > rows[i].near_next + 0.2 for i in range(1, 30))
    assert document_fingerprints(corpus(spark, [])).count() == 0
