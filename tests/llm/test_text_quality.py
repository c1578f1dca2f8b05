import random
import re
from collections import Counter

from aislewise.llm import jobs
from aislewise.llm.text_quality import QualityThresholds, assess_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    rows_match,
    split_words,
)


def expected_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_brute_force_without_python_udfs(spark, folder_of):
    rng = random.Random(7)
    fragments = ["a ", "b ", "a\n", "\n", " \n", "#* ", "😀\r\n"]
    rows = [
        (i, "".join(rng.choices(fragments, [9, 9, 3, 1, 1, 1, 1], k=i)))
        for i in range(80)
    ] + EDGE_CASE_ROWS
    rows += [
        (100 + extra, f"a b c d e {generate_text(1, 39 + extra)} a b c d e")
        for extra in (0, 1)
    ]
    report = jobs.quality_report(spark, folder_of(documents=documents(spark, rows)))
    assert rows_match(
        report.select(report.columns[:7]),
        [(doc_id, *expected_quality_metrics(text)) for doc_id, text in rows],
    )
    assert report.where("base_failed and kept").isEmpty()
    assert not re.search(
        "Python|Arrow|Pandas", report._jdf.queryExecution().executedPlan().toString()
    )


def test_removes_boilerplate_per_host_and_rejects_documents_left_too_short(
    spark, no_broadcasts
):
    footer = "Copyright {} by the made-up shop, all rights and so on reserved for ever"
    body = {i: generate_text(i, 30) for i in range(20)}
    rows = [
        (
            i,
            f"{footer.format(1990 + i)}\n\n{body[i]}\n{footer.format(7).upper()}!",
            None,
            "shop",
        )
        for i in range(3)
    ]
    rows += [(3, f"{footer.format(1)}\njust three words", None, "shop")]
    rows += [(i, f"{body[i]}\n{footer.format(1)}", None, "blog") for i in range(4, 7)]
    rows += [(i, body[7], None, "shop") for i in range(7, 13)]
    rows += [(i, f"Home | About\n{body[i]}", None, None) for i in range(13, 17)]
    thresholds = QualityThresholds(max_documents=3, max_repeat_percent=100)
    result = assess_quality(documents(spark, rows), limits=thresholds)
    assert rows_match(
        result.select("doc_id", "kept", "n_removed_lines", "clean_text"),
        [(i, True, 2, f"\n{body[i]}") for i in range(3)]
        + [(3, False, 1, "just three words")]
        + [(i, True, 0, text) for i, text, _, _ in rows[4:13]]
        + [(i, True, 1, body[i]) for i in range(13, 17)],
    )


def test_filter_results_match_brute_force_line_counts_per_host(spark, folder_of):
    rng = random.Random(1)
    thresholds = QualityThresholds()
    boilerplate_templates = [
        f"{generate_text(-number, 4 * number)}, No. {{}}!" for number in range(1, 7)
    ]

    def make_text(seed):
        sampled = [
            template
            for rank, template in enumerate(boilerplate_templates)
            if rng.random() < 0.35 - 0.05 * rank
        ]
        lines = [
            rng.choice([str.upper, str.lower])(template.format(rng.randrange(999)))
            for template in sampled
        ]
        return "\n".join([generate_text(seed, rng.randrange(25)), *lines])

    def normalise_line(line):
        return re.sub(r"[\s,.!]", "", re.sub("[0-9]+", "0", line.lower()))

    rows = [
        (i, make_text(i), None, rng.choices(["large", "small", None], [12, 2, 1])[0])
        for i in range(400)
    ]
    rows += rows[:40]
    distinct_docs = {(host, text) for _, text, _, host in rows if split_words(text)}
    docs_per_host = Counter(host for host, _ in distinct_docs)
    doc_freq = Counter(
        (host, line)
        for host, text in distinct_docs
        for line in set(map(normalise_line, text.split("\n")))
    )

    def build_expected_row(doc_id, text, _, host):
        max_doc_freq = min(
            thresholds.max_documents,
            max(
                thresholds.max_share * docs_per_host[host], thresholds.min_documents - 1
            ),
        )
        n_removed = sum(
            len(split_words(line))
            for line in text.split("\n")
            if doc_freq[host, normalise_line(line)] > max_doc_freq
        )
        n_words, *_, failed = expected_quality_metrics(text)
        return (
            doc_id,
            not failed
            and n_words - n_removed
            >= max(thresholds.min_words, thresholds.min_kept_share * n_words),
            n_removed,
        )

    expected = [build_expected_row(*row) for row in rows]
    assert len({(is_kept, n_removed > 0) for _, is_kept, n_removed in expected}) == 4
    report = jobs.quality_report(spark, folder_of(documents=documents(spark, rows)))
    assert rows_match(report.select("doc_id", "kept", "n_removed_words"), expected)


def test_max_share_threshold_only_affects_small_hosts(spark):
    host_sizes = {"small": 10, "large": 60}
    rows = [
        (i, "menu\n" * (i < 5) + generate_text(i, 20), None, host)
        for host, size in host_sizes.items()
        for i in range(size)
    ]
    assert (
        assess_quality(documents(spark, rows)).where("n_removed_lines > 0").count() == 5
    )


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).collect() == []
