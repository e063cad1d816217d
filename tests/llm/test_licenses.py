import random

from feedkeeper.llm import licenses


def test_phrases_match_a_plain_search(documents, prose):
    """Made-up texts sprinkled with licence names, whole, broken and run together."""
    draw, rows = random.Random(5), []
    bits = [*licenses.PHRASES.values(), "mit", "license", "cc", "by", "gnu general", "MIT License.", "CC-BY", "Apache\nLicense,"]
    for i in range(120):
        words = prose(i, draw.choice([0, 3, 31, 64, 65, 300])).split()
        for _ in range(draw.randrange(6)):
            words.insert(draw.randrange(len(words) + 1), draw.choice(bits))
        rows.append((i, " ".join(words)))
    rows += [(900, None), (901, ""), (902, "mit license " * 5000)]
    texts = dict(rows)
    for r in licenses.license_matches(documents(rows)).collect():
        words = [w.decode() for w in licenses.words_of((texts[r.doc_id] or "").encode())]
        expected = {(label, i) for label, phrase in licenses.PHRASES.items() for i in range(len(words))
                    if words[i:i + len(phrase.split())] == phrase.split()}
        found = [(m.label, m.first_word) for m in r.matches if m.phrase]
        assert r.n_words == len(words) and len(found) == len(expected) and set(found) == expected


def test_statements_are_found_by_containment(documents, prose):
    """The join finds exactly the blocks in which a brute-force count finds enough template words."""
    draw, wanted = random.Random(6), licenses.templates()
    rows = []
    for i in range(80):
        words = list(draw.choice(wanted).words)
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = b"other"
        rows.append((i, f"{prose(i, draw.randrange(70))} {b' '.join(words).decode()} {prose(-i, 40)}"))
    texts = dict(rows)
    for r in licenses.license_matches(documents(rows), wanted).collect():
        words, expected = licenses.words_of(texts[r.doc_id].encode()), set()
        for start in range(0, len(words), licenses.STRIDE):
            block = set(words[start:start + 2 * licenses.STRIDE])
            expected |= {(t.label, start) for t in wanted if not t.phrase and len(set(t.words) & block) >= t.needed}
        assert {(m.label, m.first_word) for m in r.matches if not m.phrase} == expected


def test_no_documents(documents):
    assert licenses.license_matches(documents([])).collect() == []
