"""Corpus operators against brute force, exact round trips and odd rows. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from shelfwatch.llm import (
    chat_rotation, conversation_trie, decontamination, language_id, line_chunks, near_duplicates, page_text, phrases,
    piecewise_fingerprint, repeated_passages, secret_scan, sharding, source_mixing,
)

DOC = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that clash with names the operators use themselves.
CLASHING = DOC + ", id long, words string, size long, hash string, copy long, times_taken long, row string, keys string"
ODD_TEXTS = [None, "", " \n\t ", "a", "12 34", "same words here again and again", "same words here again and again",
             "é ß \U0001F600 \x00 end", "word " * 60_000, "x" * 300_000]
WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha", "le") for b in ("n", "r", "st", "m", "lk", "p", "ss", "t")]


def made_up(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def docs_of(spark, texts, schema=DOC, **columns):
    extra = schema.count(",") - 4
    return spark.createDataFrame(
        [(i, t, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", ["s"] * len(texts))[i], 0, *[None] * extra)
         for i, t in enumerate(texts)], schema)


OPERATORS = {
    "languages": lambda d: language_id.identify_languages(d, language_id.learn_languages(d)),
    "secrets": secret_scan.scan_secrets,
    "near duplicates": near_duplicates.near_duplicate_groups,
    "line chunks": line_chunks.drop_repeated_chunks,
    "repeated passages": repeated_passages.drop_repeated_passages,
    "fingerprints": piecewise_fingerprint.compare_with_followers,
    "shards": sharding.assign_shards,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, name):
    docs = docs_of(spark, ODD_TEXTS, CLASHING)
    assert {r.doc_id for r in OPERATORS[name](docs).select("doc_id").collect()} == set(range(len(ODD_TEXTS)))
    assert OPERATORS[name](docs.limit(0)).count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_on_odd_and_empty_tables(spark, tmp_path, name, stage):
    spark.createDataFrame([(1, " ".join(made_up(1, 20))), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = docs_of(spark, ODD_TEXTS, CLASHING, source=[None, "a", "b"] + ["c"] * 7)
    kept = stage(spark, docs, str(tmp_path))
    assert kept.columns[:len(docs.columns)] == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} <= set(range(len(ODD_TEXTS)))
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_one_row_of_every_group_stays(spark):
    text, other = " ".join(made_up(1, 30)), " ".join(made_up(2, 30))
    rows = [(1, text), (1, text), (2, text), (None, text), (1, other), (3, None), (3, None), (None, other + " x")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, text), (1, other), (3, None), (3, None)], key=str)


def test_near_duplicate_groups_equal_brute_force(spark):
    texts = []
    for group in range(12):
        words = made_up(group, 120)
        for copy in range(group + 1):
            edited = list(words)
            for at in random.Random(copy).sample(range(120), copy % 5):
                edited[at] = "changed"
            texts.append(" ".join(edited).upper() if copy % 2 else "  ".join(edited))
    texts += ["two words", "Two\nwords", "", None]
    sets = [{tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if (w := (t or "").encode().lower().split()) else set() for t in texts]
    lowest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    lowest[i] = min(lowest[i], lowest[j])
    rows = near_duplicates.near_duplicate_groups(docs_of(spark, texts), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), lowest[i], lowest[i] == i) for i, s in enumerate(sets)}


def test_held_out_languages_are_recognised(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held = language_id.identify_documents(spark, sf001).where("held_out").join(docs, "doc_id").where("lang is not null")
    assert held.where("lang_pred = lang").count() >= 0.98 * held.count() > 100


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["token", "=", " ", ": ", '"', "AKIA", "ABCDEFGH12345678", "deadbeef", "0123456789abcdef", "é", "secret", "api_key", "s3", "K"]), max_size=14))
def test_known_secret_forms_equal_plain_patterns(parts):
    text = "".join(parts)
    assign = r"""(?a:(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
    want = [(*m.span(), "assign") for m in re.finditer(assign, text) if len(m[2]) >= 6]
    want += [(*m.span(), k) for k, p, n in (("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)) for m in re.finditer(p, text) if len(m[0]) >= n]
    found = [s for s in secret_scan.find_secrets(text) if s[2] not in secret_scan.CLASSES]
    assert found == sorted(want, key=lambda s: (s[0], secret_scan.KINDS.index(s[2])))


def test_random_strings_are_found_and_harmless_ones_are_not():
    # Invented strings, not credentials.
    random_looking = "q7Zk2mXv9RtLp4WsYb8Nc"
    assert [s[2] for s in secret_scan.find_secrets(f"see {random_looking} there")] == ["entropy_base64"]
    for harmless in ("123e4567-e89b-12d3-a456-426614174000", "docs/how-to-install/the-package", "abcdefghijklmnopqrstuvwxyz",
                     "-".join(made_up(1, 200)) + "-2024-05-17", "/usr/" + "/".join(made_up(2, 200)) + "/2"):
        assert not secret_scan.find_secrets(harmless)


def test_benchmark_passages_with_replaced_words_are_found(spark):
    item = made_up(99, 20)
    replaced = [w if i % 6 else "other" for i, w in enumerate(item)]
    texts = [" ".join(made_up(1, 50)), " ".join(made_up(2, 30) + item + made_up(3, 30)), ", ".join(replaced).upper(),
             " ".join(sorted(item)), None]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.contaminated(docs_of(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7)}


def test_short_items_are_found_whichever_words_were_replaced(spark):
    items, texts, want = [], [], set()
    for size in range(1, 16):
        item = [f"i{size}w{n}" for n in range(size)]
        items.append((size, " ".join(item)))
        for changed in itertools.chain.from_iterable(itertools.combinations(range(size), n) for n in range(min(size, 3))):
            if (size - len(changed)) * 100 >= 80 * size:
                want.add((len(texts), size))
            texts.append(" ".join(["before", *("other" if n in changed else w for n, w in enumerate(item))]))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated(docs_of(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want


def test_pages_without_an_article_lose_what_the_host_repeats(spark):
    shared = "<div>Home of the town paper. News sports weather and more every day</div>"
    page = "<html><body>{}<p>{} &amp; more<div class='sidebar'>old</div></body>"
    rows = [(i, f"http://host.example/{i}", page.format(shared, " ".join(made_up(i, 12)))) for i in range(3)]
    rows += [(3, None, "<article><h1>Title</h1><p>Body  <b>te</b>xt<nav>menu</nav></article><p>after"), (4, "x", None)]
    texts = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {**{i: " ".join(made_up(i, 12)) + " & more" for i in range(3)}, 3: "Title Body text", 4: ""}


@pytest.mark.parametrize("page, text", [
    ("<p>The text</p><p class='advert'>Buy<br>now <img src='x'>cheap</p><p>goes on", "The text goes on"),
    ("<p>See <span class='comment'>this</span> remark</p><div class='notice-board'>and the board</div>", "See this remark and the board"),
    ("<p>The text</p><div class='comments'>First!</div><div class='related-comments'>Second!</div>", "The text"),
])
def test_clutter_inside_articles(page, text):
    assert page_text.read_page(f"<article>{page}</article>")[0] == text


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article>The text</article><div class='sidebar'>old</div></div>",
    "<form><nav>menu</nav><div id='menu-page'><main>The <b>text</b></main></div><input></form>",
    "<main><h1>Top</h1><div class='with-comments'><article>The text</article></div></main>",
    "<div class='social'><article>The text</article><div class='comments'><article>A longer comment</article></div></div>",
    "<main>The text<div class='related'><article>Other</article></div></main>",
    "<div role='main' class='no-sidebar'>The text<form>Search</form></div><aside><article>Teaser</article></aside>",
])
def test_articles_inside_clutter_like_frames_are_read(page):
    assert page_text.read_page(f"<html><body>{page}<p>after</body></html>")[0] == "The text"


def open_pages(spark, texts):
    rows = [(i, "http://large.example/", f"<p>{text}</p>") for i, text in enumerate(texts)]
    rows = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(rows, key=lambda r: r.page_id)]


def test_boilerplate_of_few_pages_goes_on_a_large_host(spark):
    own = [" ".join(f"w{i}x{n}" for n in range(30_000)) for i in range(40)]
    shared = [" ".join(made_up(i // 2, 20)) for i in range(40)]
    assert open_pages(spark, [f"{a} {b}" for a, b in zip(own, shared)]) == own


def test_near_copies_of_a_page_keep_their_text(spark):
    menu = " ".join(made_up(500, 15))
    story = made_up(501, 60)
    dated = [*story[:30], "yesterday", *story[31:]]
    own = [" ".join(story), " ".join(dated), " ".join(story[:50]), *(" ".join(made_up(i, 40)) for i in range(3)), "Contact"]
    assert open_pages(spark, [f"{menu}</p><p>{text}" for text in own]) == own
    assert open_pages(spark, own[:2]) == own[:2]


def test_repeated_passages_go_once_and_the_rest_is_untouched(spark):
    passage = [" ".join(made_up(i, 8)) for i in range(30)]
    texts = ["\n".join(passage), "\n".join(["intro", *passage, "outro"]), "one\ntwo", "single line", None]
    rows = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(docs_of(spark, texts)).collect()}
    assert [rows[i].text for i in (0, 2, 3, 4)] == [texts[i] for i in (0, 2, 3, 4)]
    left = rows[1].text.split("\n")
    assert rows[1].lines_removed >= 20 and left[0] == "intro" and left[-1] == "outro" and len(left) == 32 - rows[1].lines_removed


def test_short_repeated_passages_go_whole(spark):
    lines = [" ".join(made_up(i, 8)) for i in range(200)]
    texts, want = ["\n".join(lines)], ["\n".join(lines)]
    for i, size in enumerate((2, 3, 4, 6, 10) * 6):
        own = [f"own {i} {n}" for n in range(4)]
        texts.append("\n".join([*own[:2], *lines[5 * i:5 * i + size], *own[2:]]))
        want.append("\n".join(own))
    texts += [f"alone\n{lines[0]}\nalone too", "again\n" * 5 + "end", "left\n\nright", "x\nleft\n\nright"]
    want += [texts[-4], "again\nagain\nend", "left\n\nright", "x"]
    rows = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(docs_of(spark, texts)).collect()}
    assert [rows[i].text for i in range(len(texts))] == want
    assert [(rows[i].chunks_removed, rows[i].lines_removed) for i in range(1, 6)] == [(1, n) for n in (2, 3, 4, 6, 10)]


def test_chunks_are_cut_alike_wherever_text_stands():
    lines = [" ".join(made_up(i, 8)) for i in range(60)]
    alone, inside = ({c["hash"] for c in line_chunks.line_chunks("\n".join(text))[0]} for text in (lines, ["one", "two", "", *lines, "end"]))
    # Only the chunks at both ends depend on what stands around the passage.
    assert len(alone) >= 8 and len(alone - inside) <= 2


def left_without_repeats(texts, least=8):
    """Texts without the lines of every two neighbouring lines that stand further up or in an earlier text."""
    seen, want = set(), []
    for text in texts:
        lines, gone, latest = text.split("\n"), set(), None
        filled = [i for i, line in enumerate(lines) if line.strip()]
        for a, b in zip(filled, filled[1:]):
            pair = tuple(lines[a:b + 1])
            if pair in seen:
                gone |= set(range(a + (pair == latest), b + 1))
            seen.add(pair)
            latest = pair
        runs = []
        for i in sorted(gone):
            runs = [*runs[:-1], [*runs[-1], i]] if runs and runs[-1][-1] == i - 1 else [*runs, [i]]
        gone = {i for run in runs if sum(c.isalnum() for n in run for c in lines[n]) >= least for i in run}
        want.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return want


def test_repeated_passages_equal_brute_force(spark):
    rnd = random.Random(11)
    lines = [" ".join(made_up(i, 2)) for i in range(12)] + ["", "  ", "}", "said again"]
    texts = ["\n".join(rnd.choices(lines, k=rnd.randint(0, 12)) + rnd.choices([f"own {i} a", f"own {i} b"], k=rnd.randint(0, 6))) for i in range(150)]
    rows = {r.doc_id: r.text for r in line_chunks.drop_repeated_chunks(docs_of(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == left_without_repeats(texts)


def test_lines_with_equal_hashes_and_other_text_stay():
    spans = [{"first": 0, "last": 1, "skip": 0, "kept": "one\ntwo"}, {"first": 2, "last": 3, "skip": 0, "kept": "other\ntext"}]
    assert line_chunks._covered(["one", "two", "three", "four"], spans) == {0, 1}


def test_closing_braces_of_unrelated_programs_stay(spark):
    texts = [f"def {a}:\n    if {a} {{\n        go({a})\n    }}\n}}\n\n{a} done" for a in made_up(3, 4)]
    rows = {r.doc_id: r.text for r in line_chunks.drop_repeated_chunks(docs_of(spark, texts)).collect()}
    assert rows == dict(enumerate(texts))


def test_edited_texts_stay_alike(spark):
    texts = [" ".join(made_up(i, 400)) for i in range(6)] + [" ".join(made_up(0, 400))]
    rows = {r.doc_id: r for r in piecewise_fingerprint.compare_with_followers(docs_of(spark, texts)).collect()}
    for i, text in enumerate(texts):
        third = len(text) // 3
        edited = text[:len(text) - third] + texts[(i - 1) % len(texts)][:third]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].near_edited > 0.4 and rows[i].near_next == (1 if i == 0 else 0)


def test_every_speaker_gets_a_rendering(spark):
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hé"), (1, 3, "ann", None), (2, 0, "system", "x")]
    rows = chat_rotation.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {r.perspective for r in rows} == {"ann", "bob"}
    for r in rows:
        trained = [r.text[s.start:s.end] for s in r.trained]
        assert trained == {"ann": ["Hi <| im_end |><|im_end|>", "<|im_end|>"], "bob": ["Hé<|im_end|>"]}[r.perspective]
        assert r.text.startswith("<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>")


def test_sources_meet_their_targets(spark):
    sizes = [(i, f"s{i % 4}", 20 + i * 7 % 90) for i in range(3000)] + [(3000, None, 5), (3001, "s0", 0)]
    df = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    rows = source_mixing.document_copies(df, rows_per_part=50).join(df.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == len(sizes) and all(0 <= r.copies <= 3 for r in rows)
    total = sum(s for _, _, s in sizes)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(total)
    for source in ("s0", "s1", "s2", "s3", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 60


def test_shards_follow_the_published_algorithm(spark, sf0001):
    def jump(key, n):
        b, j, key = -1, 0, key % (1 << 64)
        while j < n:
            b, key = j, (key * 2862933555777941757 + 1) % (1 << 64)
            j = int((b + 1) * (float(1 << 31) / ((key >> 33) + 1)))
        return b

    rows = sharding.shard_documents(spark, sf0001).collect()
    assert all(r["shard"] == jump(r.doc_id, 16) and r.grown_shard == jump(r.doc_id, 17) for r in rows)
    assert all(r["shard"] == r.grown_shard or r.grown_shard == 16 for r in rows)
    for shard in range(16):
        slots = sorted(r.slot for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert all(r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in rows)


def test_blocks_of_a_bucket_join_all_linked_components(spark, monkeypatch):
    # Neighbours in each chain share over 80% of their shingles, its ends do not; small blocks split the buckets.
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    texts = [" ".join(made_up(chain, 100)[:100 - 6 * step] + made_up(50 + chain, 6 * step)) for step in range(6) for chain in range(5)]
    rows = near_duplicates.near_duplicate_groups(docs_of(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i % 5 for i in range(len(texts))}
