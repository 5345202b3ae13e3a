"""Small tables built here, odd rows included, against plain Python versions."""

import hashlib
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gatehouse.llm import language_id, line_dedup, toxicity, wrappers
from gatehouse.llm.cover_tree import CoverTree, linked, similar_vectors
from gatehouse.llm.components import connected_components
from gatehouse.llm.forced_boundaries import boundary_encoder, encode_texts
from gatehouse.llm.fragments import WordEncoder, tokenizer_path
from gatehouse.llm.line_dedup import drop_repeated_lines, similar_lines, split_lines
from gatehouse.llm.ngram_join import BINS, meetings, similar_texts
from gatehouse.llm.packing import pack_texts, plan_sequences
from gatehouse.llm.repetition import repetition_rules
from gatehouse.llm.token_counts import count_tokens

# Made up for the tests.
ODD = [None, "", " ", "\n\n", "a", "  two  words ", "It's 'ss ''s don'ts, x''ll!", "é áb É Straße İ ΑΣ", "日本語 テキスト",
       "😀👍🏽 a😀b", "a▁ b▁▁c ▁", "\x1c a\x1db \x85c\r\n\t d", "1234 5.90 ½ ²", "<|endoftext|>", "a<|endoftext|>b <|startoftext|>",
       "same words here " * 40, "same words here " * 40, "x" * 3000, "one\ntwo\none\n\nthree\none"]
WORDS = "river stone cloud market garden window letter summer coffee planet bridge yellow simple travel silver".split()


def prose(rng: np.random.Generator, n: int) -> str:
    return " ".join(rng.choice(WORDS, n) + rng.integers(0, 30, n).astype(str))


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(3)
    texts = ODD + [prose(rng, int(n)) for n in rng.integers(5, 3000, 12)]
    return spark.createDataFrame([(k * 3, t, "x", "clash") for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, n_tokens string").repartition(3).cache()


def by_key(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_repetition_counts(docs):
    found = by_key(repetition_rules(docs))
    for doc_id, text in [(r.doc_id, r.text or "") for r in docs.collect()]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        inside = {j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert row.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_ids_and_decoding_match_the_tokenizer(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    found = by_key(encode_texts(docs, keep=["doc_id"], digests=True))
    whole = by_key(encode_texts(docs))
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert found[row.doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert whole[row.doc_id].ids == ids and whole[row.doc_id].decoded == (row.text or "")
        assert whole[row.doc_id].n_tokens == len(ids)


def test_cuts_never_split_a_token():
    encoder = boundary_encoder(tokenizer_path("byte_bpe_50k.json"))
    assert all(len(encoder.cuts(token)) == 1 for k, token in encoder.tokens.items() if k < 50_256)
    assert len(encoder.cuts("naïveté zz\n".encode())) > 1


def test_token_counts_match_the_tokenizer(docs):
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    found = by_key(count_tokens(docs, limit=100))
    for row in docs.collect():
        n = len(model.encode(row.text or ""))
        assert (found[row.doc_id].n_tokens, found[row.doc_id].over_limit) == (n, n > 100)
        assert found[row.doc_id].n_bytes == len((row.text or "").encode())


def test_packing_is_gapless_and_complete(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    rows = pack_texts(docs, capacity=512, with_ids=True).toPandas().sort_values(["sequence_id", "offset"])
    for _, own in rows.groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 512
    for row in docs.collect():
        own = rows[rows["doc_id"] == row.doc_id].sort_values("piece")
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert [i for part in own["ids"] for i in part] == ids
        assert own["start"].tolist() == list(range(0, len(ids), 512))
        assert own["ids_crc32"].tolist() == [zlib.crc32(np.array(p, "<u4").tobytes()) for p in own["ids"]]
    # Here a perfect packing exists, so nothing may be wasted.
    assert plan_sequences({300: 10, 212: 10, 256: 4, 100: 5, 412: 5}, 512)["sequence"].max() < 17


def test_similar_texts_match_brute_force(spark):
    rng = np.random.default_rng(5)
    texts = dict(enumerate(ODD))
    for k in range(12):
        words = prose(rng, int(rng.integers(30, 200))).split()
        for copy in range(6):
            texts[len(texts)] = " ".join(words)
            words[int(rng.integers(len(words)))] = f"Changed{copy}"
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    for n, percent in ((3, 90), (5, 80)):
        sets = {}
        for k, text in texts.items():
            words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            sets[k] = {tuple(words[j:j + n]) for j in range(max(1, len(words) - n + 1))} if words else set()
        first = {k: k for k in texts}
        for _ in texts:
            for a in texts:
                for b in texts:
                    if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                        first[a] = first[b] = min(first[a], first[b])
            if all(first[first[k]] == first[k] for k in first):
                break
        found = by_key(similar_texts(df, n=n, percent=percent, block=4))
        assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {k: (len(sets[k]), first[k]) for k in texts}


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.3, np.repeat(base[:1], 30, axis=0)])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [])]
    found = by_key(similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block=32), "vec_id")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    first = np.arange(len(unit))
    for _ in unit:
        first = np.where(near, first[None, :], len(unit)).min(axis=1)
    for k in range(len(unit)):
        assert (found[k].n_links, found[k].component_id) == (near[k].sum() - 1, first[k])
    assert all(found[k].n_links == 0 and found[k].component_id == k for k in range(1000, 1005))


def test_vectors_in_all_directions_get_no_useless_nets():
    rng = np.random.default_rng(9)
    points = rng.normal(size=(1500, 64))
    points[:300] = points[0]
    points[300:400] = points[300] + rng.normal(size=(100, 64)) * 0.3
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    assert len(CoverTree(points.astype(np.float32)).centres) == 1
    near = points @ points.T >= 0.9
    alone, _ = linked(points, None, 0.9)
    assert (alone == near.sum(axis=1) - 1).all()
    both, label = linked(points[::2], points[1::2], 0.9)
    assert (both == np.concatenate([near[::2, 1::2].sum(axis=1), near[1::2, ::2].sum(axis=1)])).all()
    assert len(set(label[:150]) | set(label[750:900])) == 1


def test_one_line_of_each_group_stays(spark):
    line = "the quick brown fox jumps over the lazy dog while seven tired sailors watch from the old harbour wall tonight"
    rows = [(1, f"{line}\nonly here\n\n", "a"), (2, f"{line.replace('tired', 'weary')}\nsecond", "b"), (3, line, "c"), (4, None, "d"), (5, "", "e")]
    found = by_key(drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_dropped_lines string")))
    assert [found[k].text for k in range(1, 6)] == [f"{line}\nonly here\n\n", "second", "", None, ""]
    assert [found[k].n_dropped_lines for k in range(1, 6)] == [0, 1, 1, 0, 0]


def test_lines_are_compared_to_their_last_character(spark):
    # Made up for the test.
    lines = ["Section 12.3", "Section 12.4", "https://example.org/garden", "https://example.org/summer/7", "Marketplace.",
             "Marketplaces, then more", "The quick brown fox jumps over the lazy dog", "The quick brown fox jumps over the lazy dogs"]
    kept = drop_repeated_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).first()
    assert kept.text.split("\n") == lines[:-1]


def test_altered_copies_are_grouped_without_comparing_all_pairs(spark, monkeypatch):
    # Made up for the test: copies of one line with one or two other words each, of which many pairs are similar and many aren't.
    rng = np.random.default_rng(11)
    original, lines = prose(rng, 60).split(), set()
    while len(lines) < 300:
        copy = list(original)
        for at in rng.integers(0, 60, rng.integers(1, 4)):
            copy[at] = f"other{rng.integers(1000)}"
        lines.add(" ".join(copy))
    lines, counts, compare = sorted(lines), [], line_dedup.open_pairs

    def counted(*args):
        counts.append(compare(*args).count())
        return compare(*args)

    monkeypatch.setattr(line_dedup, "open_pairs", counted)
    found = split_lines(spark.createDataFrame([(k, x) for k, x in enumerate(lines)], "doc_id long, text string"), "text", "doc_id")
    groups = similar_lines(found, 0.8, 7).collect()
    assert len(groups) == 300 and len({r.component for r in groups}) == 1
    assert counts[0] < 300


def test_long_lines_with_scattered_changes_meet(spark):
    # Made up for the test: two versions each of many lines, with as many changed words as similar lines can have.
    rng = np.random.default_rng(3)

    def runs(line):
        return {line[k:k + 7] for k in range(len(line) - 6)}

    pairs = []
    while len(pairs) < 400:
        words = ["".join(rng.choice(list("abcdefghijklmnop"), rng.integers(3, 9))) for _ in range(60)]
        other = list(words)
        for at in rng.choice(60, 4, replace=False):
            other[at] = "".join(rng.choice(list("qrstuvwxyz"), 5))
        one, two = runs(" ".join(words)), runs(" ".join(other))
        if len(one & two) >= 0.8 * len(one | two):
            pairs.append((" ".join(words), " ".join(other)))
    found = split_lines(spark.createDataFrame([(k, "\n".join(x)) for k, x in enumerate(pairs)], "doc_id long, text string"), "text", "doc_id")
    assert similar_lines(found, 0.8, 7).count() >= 2 * 396


def test_similar_lines_in_crowded_bands_match_brute_force(spark):
    # Made up for the test: of two letters only, so that each line shares bands with many that aren't similar.
    rng = np.random.default_rng(5)
    short = {"".join(rng.choice(list("ab"), 11)) for _ in range(300)}
    lines = sorted(short | {x + "a" for x in short})
    sets = [{x[k:k + 7] for k in range(len(x) - 6)} for x in lines]
    links = [(a, b) for a in range(len(lines)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    found = split_lines(spark.createDataFrame([(k, x) for k, x in enumerate(lines)], "doc_id long, text string"), "text", "doc_id")
    groups = {r.node: r.component for r in similar_lines(found, 0.8, 7, block=50).collect()}
    h = {r.id: r.h for r in found.collect()}
    assert links and {h[k] for pair in links for k in pair} == set(groups)
    assert all(groups[h[a]] == groups[h[b]] for a, b in links)


def test_languages_of_held_out_texts(spark):
    rng = np.random.default_rng(1)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["strü", "ench", "ött"], "cc": ["qui", "aux", "éte"]}
    rows = [(lang, " ".join("".join(rng.choice(parts, 3)) for _ in range(20))) for lang, parts in syllables.items() for _ in range(30)]
    df = spark.createDataFrame(rows, "lang string, text string")
    model = language_id.fit_languages(df.limit(90))
    test = spark.createDataFrame([(x, " ".join("".join(rng.choice(p, 2)) for _ in range(9))) for x, p in syllables.items()]
                                 + [("und", t) for t in (None, "", "123 !", "😀")], df.schema)
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in language_id.identify_language(test, model).collect())
    empty = language_id.fit_languages(df.limit(0))
    assert language_id.identify_language(test, empty).where("lang_pred = 'und'").count() == 7


def test_languages_do_not_depend_on_neighbours(spark):
    texts = ["d", "ja", "x", "", None, "der Hund", "the dog", "1 2", "d", "é"]
    alone = [language_id.grams(language_id.TextSlice(pa.array([t])))[0].tolist() for t in texts]
    buckets, bounds = language_id.grams(language_id.TextSlice(pa.array(texts)))
    assert [buckets[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == alone


def test_scripts_without_spaces_are_scored_to_their_end():
    text = "ab cd" + "\u6211\u5011\u4eca\u5929" + " ef"
    stems, owner = toxicity.stems(language_id.TextSlice(pa.array([text, "\u5929"])))
    single = toxicity.stems(language_id.TextSlice(pa.array(["\u5929"])))[0]
    assert owner.tolist() == [0] * 7 + [1] and stems[0][5] == stems[0][7] == single[0][0]


def test_toxic_passages_are_found(spark):
    rng = np.random.default_rng(2)
    bad = ["grubfart", "snotling", "wormface"]  # invented insults
    def text(toxic):
        words = prose(rng, 80).split()
        for k in rng.integers(0, 80, 5 * toxic):
            words[k] = str(rng.choice(bad))
        return " ".join(words)
    rows = [(k, text(k % 2), k % 2) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table)
    test = spark.createDataFrame([(k, text(k % 2), k % 2) for k in range(40)] + [(99, None, 0)], "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(test, model).collect()
    assert all(r.predicted == r.toxic and bool(r.passages) >= r.toxic for r in found)


def test_words_of_all_latin_letters_are_encoded_as_the_tokenizer_does():
    encoder = WordEncoder(tokenizer_path("word_bpe_49k.json"))
    words = [f"{chr(c) * k}ab{chr(c)} x'{chr(c)}" for c in range(0x21, 0x250) for k in (1, 2)]
    expected = encoder.tokenizer.encode_batch(words, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(words)] == [e.ids for e in expected]


def test_maximal_segments():
    at, scores = np.array([0, 2, 10, 11]), np.array([2.0, 3.0, 1.0, 4.0])
    assert toxicity.maximal_segments(at, scores, 1.0) == [(0, 2, 4.0), (10, 11, 5.0)]
    assert toxicity.maximal_segments(at, scores, 0.1) == [(0, 11, pytest.approx(9.2))]


def test_main_text_of_pages(spark):
    def page(k, items, body):
        menu = "".join(f"<li><a href=/{i}>item {i}</a>" for i in range(items))
        return (f"<html><head><title>T{k}</title><script>var a='</p>';</script></head><body><div class='top menu'><ul>{menu}</ul></div>"
                f"<div id=content><h4>Known to all.</h4><p>{body} &amp; more\n text<br>here</div><div class=comments><p>first! {k}</p></div></body>")
    rows = [(k, "http://a.example/x", page(k, k + 1, f"Body {k}")) for k in range(8)] + [(8, None, None), (9, "x", "<p")]
    found = by_key(wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert [found[k].text for k in range(8)] == [f"Body {k} & more text here" for k in range(8)]
    assert found[8].text == "" and found[9].n_chars == 0


def test_template_texts_in_articles_are_left_out(spark):
    # Made up for the test: a sign-up line without a telling name, in articles with ids of their own.
    rows = [(k, "http://a.example/x", f"<article id=post-{k} class='post p{k}'><h1>Title {k}</h1>" + f"<p>Words {k}</p>" * (k % 3 + 1)
             + "<div class=box><p>Get our letter every week</p></div>" + "<h2>Rare</h2>" * (k == 3) + "</article>"
             + "<div><p>Elsewhere</p></div>" * (k % 2)) for k in range(9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    found = by_key(wrappers.extract_text(pages), "page_id")
    assert [found[k].text for k in range(9)] == [
        "\n".join([f"Title {k}"] + [f"Words {k}"] * (k % 3 + 1) + ["Rare"] * (k == 3)) for k in range(9)]
    parts = {r.slot: (r.optional, r.repeated, len(r.fixed)) for r in wrappers.infer_wrappers(pages).collect()}
    assert parts == {"": (False, False, 0), ">article.post p": (False, True, 1), ">div>p": (True, False, 0)}
    assert wrappers.extract_text(pages.limit(0)).count() == 0


def test_broken_tags_take_time_in_proportion():
    for page in ("<p class=\"x>word ", "<div>a", "<script ", "<p a='", "<", "<p title='a>b' id=\"c\">"):
        started = time.perf_counter()
        wrappers.read_page(page * (1_000_000 // len(page)))
        assert time.perf_counter() - started < 30
    assert wrappers.read_page("<p title='1 > 0' alt=\"<b>\">kept<p class=\"open>also") == [(">p", False, "kept"), (">p.open", False, "also")]


def test_main_text_of_mixed_layouts_and_copies(spark):
    # Made up for the test: unrelated pages without a url, and copies of one page.
    rows = ([(0, None, "<article><p>Marked</article>"), (1, None, "<div><p>Plain</div>")]
            + [(k, "http://b.example/x", "<div><p>Only block</div>") for k in range(2, 8)])
    found = by_key(wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert [found[k].text for k in range(8)] == ["Marked", "Plain"] + ["Only block"] * 6


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 140)}


@pytest.mark.parametrize("operator", [repetition_rules, encode_texts, count_tokens, pack_texts, similar_texts, drop_repeated_lines])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_meetings_do_not_depend_on_batches():
    """Blocks that go on over several batches, against all pairs of each block."""
    rng = np.random.default_rng(3)
    rows = sorted((int(g), int(o), int(o + t)) for g, o, t in rng.integers(0, [4, 2, 2], (90, 3)))
    gram, one, two = map(list, zip(*rows))
    left, component = rng.random(90) < 0.5, rng.integers(0, 5, 90)
    left |= np.equal(one, two)
    table = pa.table({"gram": pa.array(gram, pa.int64()), "one": pa.array(one, pa.int32()), "two": pa.array(two, pa.int32()),
                      "left": pa.array(left), "id": pa.array(range(90), pa.int64()), "component": pa.array(component),
                      "size": pa.array([50] * 90, pa.int64()), "matches": pa.array([1] * 90, pa.int32()),
                      "bins": pa.array([bytes(BINS)] * 90)})
    expected = sorted((a, b) for a in range(90) for b in range(a + 1, 90) if rows[a] == rows[b]
                      and component[a] != component[b] and (one[a] == two[a] or left[a] != left[b]))
    for size in (1, 7, 90):
        found = [out.to_pydict() for out in meetings(table.to_batches(max_chunksize=size), 80)]
        assert sorted(p for f in found for p in zip(f["a"], f["b"])) == expected
