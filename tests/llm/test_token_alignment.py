import hashlib
import os
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from feedkeeper.llm import token_alignment
from feedkeeper.llm.jobs import token_overlaps

FOLDER = Path(os.environ["TOKENIZER_DIR"])
# Texts made up for the tests: several scripts, odd spaces, control characters, and what looks like special tokens.
TEXTS = ["Plain words, and 12 numbers.", "plain  words   and\n\n  odd \t spaces ", " leading", "naïve café — 日本語 🙂 привет", "<|endoftext|> and </s><s>",
         "one▁two", "\x00\x1c a", "a  b　c", "x" * 3000, "(a);\r\n b;\r", "Plain words, and 12 numbers.", "the cat the cat the dog", "", None]


@pytest.fixture(scope="module")
def both():
    return token_alignment.Aligner((FOLDER / "byte_bpe_50k.json").read_bytes(), (FOLDER / "piece_bpe_32k.model").read_bytes())


def spans(both, text):
    """Each token's id and byte range, on both sides, with the first tokenizer's own library."""
    first = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    whole = b" " + (text or "").encode()
    sides = []
    for ids, tokens in ((first.encode(" " + text, add_special_tokens=False).ids, both.bytes_a),
                        (both.second.encode(text), both.bytes_b)) if text else ():
        place, side = 0, []
        for number in ids:
            side.append((number, place, place := place + len(tokens[number])))
        if b"".join(tokens[number] for number in ids) != whole:
            return [], []
        sides.append(side)
    return sides or ([], [])


def expected(both, texts):
    """Every pair of tokens compared, straight from the definition."""
    links, groups = [], []
    for text in texts:
        a, b = spans(both, text)
        links.append([(x, y) for x, from_x, to_x in a for y, from_y, to_y in b if from_x < to_y and from_y < to_x]
                     if len(a) < 500 else [])
        ends = sorted({end for *_, end in a} & {end for *_, end in b})
        cut = [[",".join(str(number) for number, _, end in side if start < end <= stop) for side in (a, b)]
               for start, stop in zip([0, *ends], ends)]
        groups.append(";".join("|".join(one) for one in cut))
    documents = Counter(pair for one in links for pair in set(one))
    highest = {a: max(n for (x, _), n in documents.items() if x == a) for a, _ in documents}
    return {i: (len(one), sum(documents[p] == highest[p[0]] for p in one), sum(documents[p] for p in one),
                groups[i].count(";") + 1 if groups[i] else 0, hashlib.sha256(groups[i].encode()).hexdigest() if groups[i] else "")
            for i, one in enumerate(links)}


@pytest.mark.parametrize("common", [0, 3, 200_000])
def test_overlaps_equal_those_found_by_comparing_all_pairs(spark, documents, both, workdir, monkeypatch, common):
    """However many pairs are sent to all tasks and however few windows are remembered."""
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    texts = [text for text in TEXTS if text != "x" * 3000]
    documents([(i, text) for i, text in enumerate(texts)]).withColumnRenamed("lang", "links").write.parquet(f"{workdir}/documents.parquet")
    found = {r.doc_id: (r.n_links, r.n_best, r.count_sum, r.n_groups, r.groups_sha256)
             for r in token_overlaps(spark, workdir, str(FOLDER)).collect()}
    assert found == expected(both, texts)


def test_tokens_equal_those_of_the_vocabulary_s_own_library(both):
    for text in TEXTS:
        a, b = both.tokens(text)
        assert [a.tolist(), b.tolist()] == [[number for number, *_ in side] for side in spans(both, text)]


def test_a_text_that_a_tokenizer_changes_has_no_tokens(both):
    assert not len(both.tokens("one▁two")[0])


def test_windows_forgotten_in_between_change_nothing(both, monkeypatch):
    texts = ["some words here, some there", "some words again"] * 3
    before = [both.align(*both.tokens(text))[0] for text in texts]
    monkeypatch.setattr(token_alignment, "REMEMBERED", 2)
    assert [both.align(*both.tokens(text))[0] for text in texts] == before


def test_an_empty_table_gives_no_rows(spark, documents, workdir):
    documents([]).write.parquet(f"{workdir}/documents.parquet")
    assert token_overlaps(spark, workdir, str(FOLDER)).count() == 0
