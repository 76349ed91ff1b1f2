"""Near-duplicate groups against comparing every pair of sets."""

from __future__ import annotations

import re

import pytest

from strata.llm.near_duplicates import near_duplicate_groups
from tests.llm.texts import ODD, corpus, words


def brute_force(texts: list[str | None], least_percent: int) -> dict[int, tuple[int, int]]:
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i : i + 5]) for i in range(max(len(found) - 4, min(len(found), 1)))})
    group = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= least_percent * len(one | other):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(own), group[i]) for i, own in enumerate(sets)}


@pytest.mark.parametrize("least_percent", [85, 80])
def test_groups_equal_brute_force(spark, least_percent):
    base = words(1, 200)
    texts = [" ".join(base)]
    for i in range(25):  # copies with ever more changed words, some beyond the threshold
        changed = list(base)
        for at in range(i // 3):
            changed[at * 19] = f"new{i}"
        texts.append(" ".join(changed))
    texts += [" ".join(words(seed, 60)) for seed in range(5, 15)]
    texts += [texts[-1].upper(), texts[-2].replace(" ", "\n\n"), *ODD, "word", "WORD", "two words"]
    result = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicate_groups(corpus(spark, texts), least_percent).collect()}
    assert result == brute_force(texts, least_percent)


def test_no_documents(spark):
    assert near_duplicate_groups(corpus(spark, [])).count() == 0
