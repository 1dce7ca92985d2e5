import random

from roadlake.llm.components import connected_components
from roadlake.llm.near_duplicates import near_duplicates, rare_postings, shared_blocks, slot_counts, summarise


def brute_force(rows):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        last = max(1, len(words) - 4)
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(last)} if words else set()
    component = {d: d for d in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {d: new if c == old else c for d, c in component.items()}
    return sorted((d, len(s), component[d]) for d, s in sets.items())


def changed(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return words


def test_equals_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts = [None, "", " \t\n", "one two", "ONE  Two", "one two three", "É été là bas ici", "é été là bas ici"]
    for size in (8, 40, 150, 700):
        for _ in range(12):
            base = rng.choices(vocabulary, k=size)
            texts += [" ".join(base)] * rng.choice([1, 1, 3])
            for _ in range(rng.choice([0, 1, 6])):  # from nearly equal to just too different
                texts.append(" ".join(changed(rng, base, rng.randrange(1, 2 + size // 30))))
            texts.append(" ".join(rng.choices(vocabulary, k=size) + passage))
    base = rng.choices(vocabulary, k=120)  # a large family, many of whose members do not link directly
    texts += [" ".join(changed(rng, base, rng.randrange(5))) for _ in range(150)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    documents = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component long")
    found = near_duplicates(spark, documents.repartition(4))
    assert sorted(map(tuple, found.collect())) == brute_force(rows)
    assert near_duplicates(spark, documents.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(i, 100) for i in range(101, 130)] + [(7, 7)]
    found = connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 1) for i in range(1, 61)] + [(i, 100) for i in range(100, 130)]


def test_near_copies_form_one_block(spark):
    words = [f"w{i}" for i in range(400)]  # two texts made up for the test, one word apart
    texts = [" ".join(words), " ".join([*words[:-1], "other"])]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    postings = rare_postings(documents, slot_counts(summarise(documents)), 5)
    assert shared_blocks(postings, 5).count() == 2
