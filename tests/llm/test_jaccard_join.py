import re
from itertools import combinations

from monthend.llm.jaccard_join import jaccard_components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def brute_force(texts):
    sets = [shingles(t) for t in texts]
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, j in combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 75 * len(sets[i] | sets[j]):
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_components_equal_brute_force(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \n", "One", "one", "one two", "É a b c d e", "é a b c d e", "a b c d e", "a b c d e"]
    for k in range(12):  # chains of copies with one more changed word each
        base = words[k * 20 : k * 20 + 60]
        for changes in range(6):
            texts.append(" ".join(f"x{k}" if i in range(3, 3 + changes) else w for i, w in enumerate(base)))
    texts += [" ".join(words[:50] + [f"own{i}-{j}" for j in range(17)]) for i in range(30)]  # at the threshold
    texts += [" ".join(words[:40] + [f"own{i}-{j}" for j in range(60)]) for i in range(30)]  # a shared passage
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, n long, token string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs).collect()}
    assert found == brute_force(texts)


def test_empty_table(spark):
    assert jaccard_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
