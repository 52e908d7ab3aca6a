"""Operators on documents against brute force, round trips and held-out accuracy, on small
tables that the tests make up; odd rows are part of each."""

import hashlib
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest

from spcflow.llm import decontamination, language, licenses, mixing, near_duplicates, personal_data, repeats, tokens

WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "r", "st", "v") for c in ("a", "e", "i", "o", "um")]


def prose(seed, n, words=WORDS):
    r = random.Random(seed)
    return " ".join(r.choice(words) for _ in range(n))


ODD = [(None, prose(900, 30)), (901, None), (902, ""), (903, "!!! ???"), (904, "x" * 300_000), (905, "kana"), (906, "kana"),
       (907, "kana"), (907, "kana")]


def test_languages_are_told_apart_and_spans_found(documents):
    one, two = "the of and with this that is are".split(), "der die und das ist nicht ein zu".split()
    rows = [(i, prose(i, 40, one if i % 2 else two), "en" if i % 2 else "de") for i in range(80)]
    model = language.learn_languages(documents(rows))
    mixed = prose(1, 30, one) + ". " + prose(2, 60, two)
    found = {r.doc_id: r for r in language.identify_languages(documents([(1, prose(500, 50, one)), (2, mixed), *ODD]), model).collect()}
    assert found[1].lang_pred == "en" and found[1].score == 1
    assert found[2].lang_pred == "de" and [s.lang for s in found[2].lang_spans] == ["en", "de"]
    assert abs(found[2].lang_spans[1].start - len(prose(1, 30, one)) - 2) < 12
    assert [found[i].lang_pred for i in (901, 902, 903)] == ["und"] * 3
    nothing = language.learn_languages(documents([(1, None, "en")]))
    assert language.identify_languages(documents([(1, "text")]), nothing).first().lang_pred == "und"


def test_viterbi_equals_the_best_of_all_label_sequences():
    import itertools
    scores = np.random.default_rng(1).normal(size=(7, 3))
    got = language.best_path(scores, np.array([0, 5, 5, 7]), 0.8)

    def worth(path, part):
        return sum(part[i, k] for i, k in enumerate(path)) - 0.8 * sum(a != b for a, b in zip(path, path[1:]))
    for a, b in ((0, 5), (5, 7)):
        best = max(itertools.product(range(3), repeat=b - a), key=lambda p: worth(p, scores[a:b]))
        assert tuple(got[a:b]) == best


def test_near_duplicates_equal_brute_force(documents):
    rows = [(i, prose(i, 60 + i)) for i in range(40)]
    base = prose(7, 67).split()
    rows += [(100 + k, " ".join(base[:5 * k + 3] + ["changed"] + base[5 * k + 4:])) for k in range(8)]
    rows += [(200, rows[3][1].upper()), (201, rows[3][1]), *ODD]
    classes = {}
    got = near_duplicates.duplicate_classes(documents(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        classes.setdefault(r.class_id, set()).add(r.doc_id)
    assert classes[7] == {7, *range(100, 108)} and classes[3] == {3, 200, 201} and classes[905] == {905, 906, 907}
    assert sum(len(c) > 1 for c in classes.values()) == 3
    kept = near_duplicates.one_of_each(documents(rows))
    assert kept.count() == 40 + 6 and kept.columns == documents(rows).columns
    assert near_duplicates.one_of_each(documents([])).count() == 0


def test_all_texts_of_a_band_group_are_compared(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    base, new = prose(5, 300).split(), prose(6, 300).split()
    # Versions of one text, each with three more of its words rewritten; the last ones share little with the first.
    rows = [(k, " ".join(new[:3 * k] + base[3 * k:])) for k in range(60)] + [(100, prose(7, 50) + " kana" * 40)]
    weights = near_duplicates.learn_weights(documents(rows))
    sets = []
    for _, text in rows:
        hashes, counts, _ = near_duplicates.shingles([text])
        sets.append((dict(zip(hashes, weights.of(hashes, counts).astype(float)))))

    def alike(a, b):
        both = sum(min(a[x], b[x]) for x in a.keys() & b.keys())
        return max(both / (sum(a.values()) + sum(b.values()) - both), len(a.keys() & b.keys()) / len(a.keys() | b.keys()))
    links = {i: sum(alike(a, b) >= 0.8 for b in sets if b is not a) for (i, _), a in zip(rows, sets)}
    got = near_duplicates.duplicate_classes(documents(rows)).collect()
    assert {r.doc_id: r.class_id for r in got} == {**dict.fromkeys(range(60), 0), 100: 100}
    assert {r.doc_id: r.n_links for r in got} == links and max(links.values()) > 10


def test_common_shingles_are_counted_in_all_documents(documents):
    # In 2 % of the first half and 0.4 % of the second.
    rows = [(i, "one two three four five" if i < 10 or i >= 998 else prose(i, 12)) for i in range(1_000)]
    rows = [rows[i] for i in (*range(0, 5), *range(10, 255), *range(5, 10), *range(255, 1_000))]
    weights = near_duplicates.learn_weights(documents(rows).repartition(1).sortWithinPartitions("doc_id"))
    parts = near_duplicates.learn_weights(documents(rows))
    shingle = near_duplicates.shingles(["one two three four five"])[0][0]
    assert shingle in weights.common and shingle in parts.common and (weights.idf == parts.idf).all()


def test_contamination_equals_brute_force(documents, spark):
    items = [(1, prose(1, 25)), (2, prose(2, 4)), (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    passage = " ".join(prose(1, 25).split()[5:17])
    rows = [(1, f"{prose(50, 20)} {passage.upper()}, {prose(51, 40)}"), (2, prose(52, 80)), (3, "A " + prose(2, 4)), *ODD]

    def brute(text):
        words, marks, hit = decontamination.words_of(text), set(), set()
        for item, t in items:
            w = decontamination.words_of(t)
            n = min(10, len(w))
            for piece in {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else ():
                for i in range(len(words) - n + 1):
                    if tuple(words[i:i + n]) == piece:
                        marks |= set(range(i, i + n))
                        hit.add(item)
        return len(words), len(marks), len(hit)
    got = decontamination.contamination(documents(rows), benchmark).collect()
    assert sorted(((r.doc_id or -1, r.n_words, r.n_hit, r.n_items) for r in got)) == sorted((i or -1, *brute(t)) for i, t in rows)
    assert got[0].items_sha256 == hashlib.sha256(b"1").hexdigest()
    cleaned = {r.doc_id: r.text for r in decontamination.remove_contamination(documents(rows), benchmark).collect()}
    assert passage.upper() not in cleaned[1] and cleaned[1].startswith(prose(50, 20)) and cleaned[1].endswith(prose(51, 40))
    assert cleaned[2] == rows[1][1] and 3 not in cleaned


def test_token_files_round_trip(documents):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [(5, "Straße, it's 12!\n\nnew  line"), (2, prose(1, 300)), (9, "<|endoftext|> tail"), *[r for r in ODD if r[0] != 904]]
    got = tokens.encode_documents(documents(rows)).orderBy("start", "doc_id").collect()
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for _, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))]
    assert [r.n_tokens for r in got] == [len(x) for x in expected]
    assert [r.ids_crc32 for r in got] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in expected]
    assert [r.start for r in got] == [sum(map(len, expected[:i])) for i in range(len(expected))]


def test_repeats_equal_brute_force(documents):
    shared = prose(1, 60)
    rows = [(1, prose(2, 50) + shared), (2, prose(3, 50) + shared + prose(4, 30)), (3, "ab" * 400), (4, shared[20:] + "é" * 80), *ODD[:4]]
    # A text longer than a block, with a passage of another text across the edge of its first block.
    long = prose(5, 40_000)
    rows += [(5, long[:repeats.BLOCK - 150] + shared + long[repeats.BLOCK:]), (6, "short")]
    assert len(rows[-2][1]) > repeats.BLOCK + 1_000
    seen, expected = set(), {}
    for i, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (t or "").encode()
        marks = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                marks[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        expected[i] = bytes(x for x, m in zip(data, marks) if not m), sum(marks), len(re.findall(b"\1+", bytes(marks)))
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in repeats.remove_repeats(documents(rows)).collect()}
    assert got == expected


def test_personal_data(documents):
    # Made-up addresses and numbers.
    text = "Mail a.b@c.de%d@e.fr now, host 10.0.0.255 or 1.2.3.256, card 4111 1111 1111 1111, tel +49 (30) 1234-5678."
    rows = [(1, text), (2, "konto DE89 3704 0044 0532 0130 00"), *ODD]
    got = {r.doc_id: r for r in personal_data.summarise_personal_data(documents(rows)).collect()}
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (2, 1, 1, 1)
    assert got[1].spans.startswith("email:5:13,email:13:20,ip:31:41,card:")
    assert got[2].spans == "iban:6:33" and got[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[901].spans == "" and personal_data.summarise_personal_data(documents(rows)).count() == len(rows)
    scores = {r.kind: r.score for r in personal_data.find_personal_data(documents(rows)).collect() if r.doc_id == 1}
    assert scores["card"] > personal_data.SCORE["card"]


def test_base_kinds_equal_plain_patterns(documents):
    # Made-up texts of pieces that look like addresses and numbers, or nearly so.
    pieces = ["a.b@c.de", "@", "x@y", "10.0.0.255", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111-1111", "+49 (30) 1234-5678",
              "+1", "0123456789", " ", " ", ", ", "é", "😀", "-", ".", "token", "7"]
    pick = np.random.default_rng(3)
    rows = [(i, "".join(pick.choice(pieces, pick.integers(1, 14)))) for i in range(400)] + ODD

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(x) < 256 for x in m.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15),
    ]

    def brute(text):
        found = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, pattern, fine) in enumerate(kinds)
                 if kind != "email" or "@" in (text or "")  # The plain pattern takes long on long words.
                 for m in re.finditer(pattern, text or "") if fine(m[0], re.sub("[^0-9]", "", m[0]))]
        return hashlib.sha256(",".join(x[2] for x in sorted(found)).encode()).hexdigest()
    got = personal_data.summarise_personal_data(documents(rows)).collect()
    assert sorted((r.doc_id or -1, r.base_sha256) for r in got) == sorted((i or -1, brute(t)) for i, t in rows)


def test_secrets_need_a_word_that_names_them(documents):
    # Made-up keys.
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    rows = [(1, f'token = "{key}"'), (2, f"commit {key} of May"), (3, f"access_token={key}=="), (4, "password " + "a" * 40), (5, "key x1")]
    got = {r.doc_id: (r.spans, r.top_score) for r in personal_data.summarise_personal_data(documents(rows)).collect()}
    assert got == {1: ("secret:9:41", 0.6), 2: ("", 0.0), 3: ("secret:13:47", 0.6), 4: ("", 0.0), 5: ("", 0.0)}


def test_account_numbers_end_where_their_country_says(documents):
    # Published sample numbers, in made-up invoice lines.
    one, two = "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00"
    rows = [(1, f"{one} BIC DEUTDEFF"), (2, f"{two} {one} 2024 TOTAL"), (3, f"{one[:-1]}3 BIC DEUTDEFF")]
    found = sorted((r.doc_id, r.match) for r in personal_data.find_personal_data(documents(rows)).collect() if r.kind == "iban")
    assert found == [(1, one), (2, two), (2, one)]


def test_sources_meet_their_targets(documents):
    rows = [(i, prose(i, 20), "en", "large" if i % 10 else "small") for i in range(2_000)]
    mixed = mixing.mix_sources(documents(rows), {"large": 1, "small": 1})
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sizes["small"] / 1_000 - 1) < 0.2 and abs(sizes["large"] / 1_000 - 1) < 0.15
    again = mixing.mix_sources(documents(rows[::-1]), {"large": 1, "small": 1})
    assert mixed.exceptAll(again).isEmpty() and again.exceptAll(mixed).isEmpty()
    ids = [r.doc_id for r in mixed.collect()]
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.5 or len(set(ids)) < 3
    assert mixing.mix_sources(documents(ODD)).columns[-1] == "copy" and mixing.mix_sources(documents([])).count() == 0


@pytest.mark.parametrize("text,found", [
    ("intro\nLicensed under CC BY-NC 4.0.\nmore", ["CC-BY-NC-4.0"]),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("Licensed under the Apache License, Version 1.1.", []),
    ("He lost his driving license in May.", []), (None, []), ("", []),
])
def test_licences(text, found):
    assert [x[2] for x in licenses.licences_in(text)] == found


def test_wrapped_licence_notices_are_found():
    for licence, texts in licenses.WORDINGS.items():
        for text in texts:
            for width, sign in ((30, "# "), (72, " * "), (72, "")):
                wrapped = "\n".join(sign + line for line in textwrap.wrap(text, width))
                assert licence in [x[2] for x in licenses.licences_in(f"some code\n{wrapped}\nmore code")], (licence, wrapped)


def test_every_licence_of_a_list_is_found():
    lines = [f"part {i}: {texts[0]}" for i, texts in enumerate(licenses.WORDINGS.values())]
    assert {x[2] for x in licenses.licences_in("\n".join(lines))} == set(licenses.WORDINGS)


@pytest.mark.parametrize("clauses,found", [(2, "BSD-2-Clause"), (3, "BSD-3-Clause")])
def test_numbers_of_clauses_do_not_count(clauses, found):
    text = licenses.WORDINGS[found][-1 if clauses == 2 else 1]
    for i, start in enumerate(("Redistributions of", "Redistributions in", "Neither the")):
        text = text.replace(start, f"\n{i + 1}. {start}")
    assert [x[2] for x in licenses.licences_in(text)] == [found]


def test_each_wording_names_one_licence():
    for licence, texts in licenses.WORDINGS.items():
        for text in texts:
            assert {x[2] for x in licenses.licences_in(text)} == {licence}
