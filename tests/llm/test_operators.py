"""The corpus operators against brute-force versions, library results and exact round trips, on small made-up texts."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from climaframe.llm import (exact_dedup, html_extraction, language, near_join, packing, piece_transducer, quality_rules,
                            token_files, tokens, toxicity, url_filter)

BLANK = re.compile(r"[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", " \n\t", "a", "A  b\r\nc ", "é, É.\x0bx’s don't", "日本語 テキスト", "x\xa0y  z   w", "<|endoftext|> x", "▁a ▁",
       "the same words again the same words again the same words again", "\nB\n\n C .\n\tD", "word " * 3000, "q" * 3000,
       "one two\none two\n \none two", "## $$ %% & | < >", "İstanbul ΣΑΣ e\u0301x \x1c y"]


def texts(seed: int = 5, n: int = 60) -> list[str]:
    """Made-up texts with exact copies, near copies and shared passages."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    made = []
    for _ in range(n):
        own = [rng.choice(vocabulary) for _ in range(rng.randint(3, 200))]
        made.append(" ".join(own))
        if rng.random() < 0.5:
            for _ in range(rng.randint(1, 4)):
                near = list(own)
                for _ in range(rng.randint(0, max(1, len(own) // 40))):
                    near[rng.randrange(len(near))] = rng.choice(vocabulary)
                made.append("\n".join(near).upper() if rng.random() < 0.2 else " ".join(near))
    return made


@pytest.fixture(scope="module")
def rows():
    made = ODD + texts()
    rng = random.Random(1)
    out = [(k * 3 % 1009, text, rng.choice(["en", "de", None]), rng.choice(["s1", None])) for k, text in enumerate(made)]
    return out + [out[30], out[30], (None, made[40], "en", "s1")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # A column that the operators also use as a name of their own.
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, n long").repartition(5)


def empty(docs):
    return docs.filter("doc_id = -1")


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[BLANK.sub(" ", text or "")].append(doc_id)
    least = {text: min((x for x in ids if x is not None), default=None) for text, ids in groups.items()}
    want = Counter((doc_id, least[key := BLANK.sub(" ", text or "")], len(groups[key]), hashlib.sha256(key.encode()).hexdigest())
                   for doc_id, text, *_ in rows)
    got = exact_dedup.exact_copies(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter({hashlib.sha256(x.encode()).hexdigest(): 1 for x in groups})
    left = exact_dedup.without_exact_copies(docs)
    assert left.columns == docs.columns
    assert Counter((r.doc_id, BLANK.sub(" ", r.text or "")) for r in left.collect()) == Counter((least[x], x) for x in groups)
    assert exact_dedup.exact_copies(empty(docs)).count() == 0


def shingles(text: str | None) -> set:
    words = WORD.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows) -> dict[int, tuple[int, int]]:
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    root = {x: x for x in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {x: (len(sets[x]), find(x)) for x in sets}


@pytest.mark.parametrize("paired, part", [(48, 2000), (2, 3)])
def test_near_copies(spark, monkeypatch, paired, part):
    monkeypatch.setattr(near_join, "PAIRED_GROUPS", paired)
    monkeypatch.setattr(near_join, "PART_SETS", part)
    rows = list(enumerate(ODD + texts(9, 70)))
    got = near_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(rows)
    assert len(got) == len(rows)


def test_near_copies_of_odd_rows(docs, rows):
    got = near_join.near_copies(docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    assert near_join.near_copies(empty(docs)).count() == 0
    left = near_join.without_near_copies(docs)
    assert left.columns == docs.columns and 0 < left.count() < len(rows)


def test_components(spark):
    rng = random.Random(2)
    pairs = [(k, k + 1) for k in range(40)] + [(100 + rng.randrange(40), 100 + rng.randrange(40)) for _ in range(25)] + [(7, 7)]
    root = {x: x for p in pairs for x in p}
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    got = near_join.components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {k: v for k, v in root.items()}


@pytest.mark.parametrize("name", [tokens.BYTE_BPE, tokens.WORD_BPE])
def test_ids_equal_the_library_s(name):
    encoder = tokens.encoder(tokens.vocabulary_path(name))
    library = Tokenizer.from_file(tokens.vocabulary_path(name))
    made = ODD + texts()[:30] + ["a <|endoftext|>b<|endoftext|>", "<|endof", "text|> <|ENDOFTEXT|> <|startoftext|>x",
                                 "Don't,stop.It's (x)…\nNew line\n\nTwo  \n three", " lead", "trail  ", "a,b;'s 12,5 %x% É.x×.é,é×,"]
    got = [ids[a:b].tolist() for _, ids, ends in encoder.encode(pa.array(made)) for a, b in zip(ends, ends[1:])]
    assert got == [library.encode(x or "", add_special_tokens=False).ids for x in made]


def test_packing_holds_every_token_once(docs, rows):
    path = tokens.vocabulary_path(tokens.WORD_BPE)
    library = Tokenizer.from_file(path)
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want.update((doc_id, k, at, len(ids[at:at + 256]), zlib.crc32(ids[at:at + 256].tobytes())) for k, at in enumerate(range(0, len(ids), 256)))
    got = packing.pack(docs, path, 1, 256).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= -(-sum(r.length for r in got) // 256) + 1
    assert packing.pack(empty(docs), path).count() == 0


def test_plans_are_whole_and_near_the_bound():
    rng = np.random.default_rng(3)
    for lengths in (rng.integers(2, 400, 500), rng.integers(120, 260, 90), np.full(1000, 3), np.array([257, 256, 255])):
        histogram = dict(Counter(lengths.tolist()))
        patterns = packing.plan_sequences(histogram, 512)
        held = Counter()
        for pattern, times in patterns:
            assert sum(pattern) <= 512
            for size in pattern:
                held[size] += times
        assert held == histogram
    assert sum(n for _, n in packing.plan_sequences({6: 4, 5: 2, 3: 2, 4: 2}, 12)) == 4  # best fit alone needs more


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    path = tokens.vocabulary_path(tokens.BYTE_BPE)
    token_files.write_token_files(docs, f"{tmp_path}/ids", path, 2)
    got = token_files.read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()
    library, at = Tokenizer.from_file(path), 0
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda x: (x is not None, x))
    want = Counter((r[0], len(ids := [*library.encode(r[1] or "", add_special_tokens=False).ids, 2]),
                    zlib.crc32(np.array(ids, "<u4").tobytes())) for r in rows)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
    for r in got:
        assert r.start == at
        at += r.n_tokens
    token_files.write_token_files(empty(docs), f"{tmp_path}/none", path, 2)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_any_id_is_read_alone():
    ids = np.random.default_rng(4).integers(0, 70_000, 5000).astype(np.uint32)
    ids[17] = 2 ** 32 - 1
    block = token_files.encode_block(ids)
    for k in (0, 17, 63, 64, 4999):
        assert token_files.read_ids(*block, np.array([k])) == ids[k]


def test_pieces_equal_the_library_s(docs, rows):
    from sentencepiece import SentencePieceProcessor

    path = tokens.vocabulary_path("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    got = piece_transducer.encode(docs, path).collect()
    assert Counter((r.doc_id, tuple(r.piece_ids)) for r in got) == Counter((r[0], tuple(library.encode(r[1] or ""))) for r in rows)
    assert all(r.round_trip for r in got)


def test_quality_statistics(docs, rows):
    def statistics(text):
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        covered = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))

    got = quality_rules.judge(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == \
        Counter((r[0], *statistics(r[1])) for r in rows)
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert quality_rules.judge(empty(docs)).count() == 0


def test_robust_distance_finds_planted_outliers(spark):
    rng = np.random.default_rng(6)
    points = rng.multivariate_normal([0, 0], [[1, 0.9], [0.9, 1]], 400).tolist() + [[3.0, -3.0]] * 60
    frame = spark.createDataFrame([(k, "g", *p) for k, p in enumerate(points)], "k long, g string, x double, y double")
    distance = {r.k: r.distance for r in quality_rules.with_distances(frame, {"x": 1e-3, "y": 1e-3}, ["g"]).collect()}
    assert min(distance[k] for k in range(400, 460)) > 40
    assert np.quantile([distance[k] for k in range(400)], 0.99) < 20


def test_documents_of_small_groups_are_judged(spark):
    rng = random.Random(7)
    text = lambda sign="": " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) + sign for _ in range(80))
    groups = [("en", "large")] * 120 + [("en", "small")] * 8 + [("de", "small")] * 8 + [(None, None)] * 8
    rows = [(k, text(), *group) for k, group in enumerate(groups)]
    signs = [(1000 + k, text("$%&"), *group) for k, group in enumerate(sorted(set(groups), key=str))]
    got = quality_rules.judge(spark.createDataFrame(rows + signs, "doc_id long, text string, lang string, source string")).collect()
    assert Counter((r.doc_id, r.kept) for r in got) == Counter((k, k < 1000) for k, *_ in rows + signs)


INSULTS = ["blockhead", "scoundrel", "nitwit"]


def made_up_labels(n: int = 400):
    """Texts of invented words; those labelled toxic hold invented insults."""
    rng, rows = random.Random(8), []
    for k in range(n):
        words = ["".join(rng.choice(["ba", "le", "to", "mi", "ru"]) for _ in range(rng.randint(1, 4))) for _ in range(60)]
        toxic = int(k % 4 == 0)
        if toxic:
            for insult in rng.sample(INSULTS, 2):
                words.insert(rng.randrange(60), insult)
        rows.append((k, " ".join(words), toxic))
    return rows


def test_toxicity(spark):
    rows = made_up_labels()
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows if k % 5] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    cases = [t for k, t, _ in rows if k % 5 == 0] + ["You blokhead and nitwitt, ba le", "«You blockhead» ba le to", None, "", " "]
    scores = model.scores(pa.array(cases))
    truth = [y for k, _, y in rows if k % 5 == 0]
    assert [int(x >= 0.5) for x in scores[:len(truth)]] == truth
    assert scores[-5] >= 0.5 > scores[-4]
    assert all(0 <= x < 0.5 for x in scores[-3:])
    disguised = ["You bl0ckhead, (nit*wit)! ba le", "sc0undrel and nit-wit.", "ba1le to*mi (ru-ba), 12 * le"]  # made up for the test
    assert [int(x >= 0.5) for x in model.scores(pa.array(disguised))] == [1, 1, 0]
    assert toxicity.learn_toxicity(docs, labels.filter("toxic = 0")).scores(pa.array(["blockhead"]))[0] < 0.5
    assert docs.select(toxicity.toxicity(model, "text").alias("score")).filter("score >= 0.5").count() == sum(y for *_, y in rows)


def test_automaton_equals_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    terms, rng = ["abcab", "bbcaa", "accba"], random.Random(3)
    automaton = toxicity.Automaton([x + "$" for x in terms])
    for _ in range(3000):
        word = "".join(rng.choice("abc") for _ in range(rng.randint(3, 7)))
        nearest = min(distance(word, x) for x in terms)
        found = automaton.match(word)
        assert (found >= 0) == (nearest <= 1)
        assert found < 0 or distance(word, terms[found // 2]) == found % 2 == nearest


def test_language(spark):
    rng = random.Random(4)
    parts = {"aa": ["sha", "lom", "ki"], "bb": ["tre", "vou", "né"]}
    text = lambda x, n: " ".join("".join(rng.choice(parts[x]) for _ in range(3)) for _ in range(n))
    rows = [(k, text(x := "aa" if k % 3 else "bb", 30), x, "h" + x) for k in range(200)]
    extra = [(900, text("bb", 30), "aa", "haa"), (901, None, None, None), (902, "12 34", "bb", "hbb")]
    frame = spark.createDataFrame(rows + extra, "doc_id long, text string, lang string, source string")
    model = language.learn_languages(frame.filter("doc_id < 900"))
    columns = [frame[x] for x in ("text", "lang", "source")]
    found = {r.doc_id: r for r in language.identify(frame, model, columns[0], columns[1], frame["source"], columns[2]).collect()}
    assert all(found[k].language == x and found[k].accepted for k, _, x, _ in rows)
    assert found[900].language == "bb"  # the text outweighs a wrong declaration
    assert not found[901].accepted and not found[902].accepted and found[902].language == "bb"
    assert language.learn_languages(frame.filter("doc_id < 0")).languages == ["und"]


def test_rare_and_unknown_languages(spark):
    rng = random.Random(5)
    parts = {"aa": ["sha", "lom", "ki"], "bb": ["tre", "vou", "né"], "unlabelled": ["gur", "wip", "ozd"], "gibberish": "abcdefghijklmnopqrstuvwxyz"}
    text = lambda x, n=20: " ".join("".join(rng.choice(parts[x]) for _ in range(4)) for _ in range(n))
    labelled = spark.createDataFrame([(text(x), x) for x in ["aa"] * 5000 + ["bb"] * 20], "text string, lang string")
    model = language.learn_languages(labelled)
    assert model.languages == ["aa", "bb"]
    rows = spark.createDataFrame([(x, text(x)) for x in parts for _ in range(20)], "truth string, text string")
    found = language.identify(rows, model, rows["text"], *[F.lit(None).cast("string")] * 3).collect()
    assert all(r.accepted == (r.truth in ("aa", "bb")) for r in found)
    assert all(r.language == r.truth for r in found if r.accepted)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header><a href="/">Site name</a></header><nav><ul><li><a>Menu {k}</a></ul></nav><div class="cookie-notice">Take cookies?</div>
<{box}><h1>Title  {k}</h1><p><b>First &amp; <i>last</i> {k}.<br>More<p>Second\n line {k}<ul><li>One {k}<li>Two {k}</ul>
<div class="ad">Buy!</div><form>Name <input></form></{close}><aside>Side</aside><section id="comments"><article>Nice {k}</article></section>
<footer>&copy; {k}</footer></body></html>"""


@pytest.mark.parametrize("box", ["article", "main", 'div class="content"'])
def test_main_text(spark, box):
    pages = [(k, f"http://h.example/{k}", PAGE.format(k=k, box=box, close=box.split()[0])) for k in range(8)]
    pages += [(90, None, None), (91, "x", ""), (92, "http://h.example/x", "plain < text"), (92, "http://h.example/x", "plain < text")]
    got = defaultdict(list)
    for r in html_extraction.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect():
        got[r.page_id].append(r.text)
    for k in range(8):
        assert got[k] == [f"Title {k}\nFirst & last {k}. More\nSecond line {k}\nOne {k}\nTwo {k}"]
    assert got[90] == got[91] == [""] and got[92] == ["plain < text"] * 2


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow")]
    urls = ["http://A.Example.NET/en/x?y", "https://example.net/EN/", "http://notexample.net/en/a", "ftp://net", "x", None,
            "a://b://c/d", "http://x.org?q=/en/"] + [f"http://h{k}.example.net/{'en' if k % 2 else 'fr'}/{k}" for k in range(60)]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(rows, rules).collect()}
    assert got[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[1] == ("example.net", "/EN/", "net/", "block") and got[2][2:] == ("net/", "block")
    assert got[3][:3] == ("net", "", None) and got[4][:3] == got[5][:3] == ("", "", None) and got[6][:2] == ("b:", "//c/d")
    assert got[7][:3] == ("x.org", "", None) and {x[3] for x in got.values()} <= {"allow", "block"}
    assert {r.verdict for r in url_filter.judge(rows.filter("page_id = 4"), rules).collect()} == {"allow"}


def test_bitmaps_never_differ_more_than_sets():
    rng = np.random.default_rng(6)
    for n in (1, 5, 300, 9000):
        a = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
        for changed in (0, 1, n // 5, n):
            b = np.unique(np.append(a[changed:], rng.integers(0, 1 << 63, changed, dtype=np.uint64)))
            ours, theirs = (np.frombuffer(near_join.flips(x), np.uint8) for x in (a, b))
            assert np.bitwise_count(ours ^ theirs).sum() <= len(np.setxor1d(a, b))
