import random

from tallyhouse.llm.decontamination import (
    LeakRules,
    find_leaks,
    flag_leaks,
    find_window_hits,
    with_template,
)
from tests.llm.corpus import collect_by_id, create_documents_df, generate_text, words
from tests.support import get_physical_plan

ITEM_SCHEMA = "item_id long, text string"
# These benchmark questions are synthetic.
QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and meets {} there. If {} then walks {} {} back to the farm, "
    "how much further than {} has {} walked in all?"
)
ITEM_TEXT = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", "Tom", 4, "miles", "Ann", "Tom"
)


def test_numbers_names_and_units_become_typed_placeholders(spark):
    text = "The NASA van took Émile twelve hours, 1,250.5 km and $3."
    (row,) = with_template(create_documents_df(spark, [(1, text)])).collect()
    assert (
        " ".join(row.template)
        == "the nasa van took <name> <number> <unit> <number> <unit> and <unit> <number>"
    )


def test_flags_copies_and_consistent_variants_but_not_inconsistent_substitutions(spark):
    texts = [
        f"{generate_text(1, 40_000)} {ITEM_TEXT}",
        ITEM_TEXT.upper().replace(" ", "\n"),
        QUESTION_TEMPLATE.format(
            "Maria", "12.5", "km", "Li", "Maria", "seven", "km", "Li", "Maria"
        ),
        QUESTION_TEMPLATE.format(
            "Maria", 3, "km", "Li", "Omar", 4, "hours", "Zoe", "Kim"
        ),
        QUESTION_TEMPLATE.format(
            "Maria", 3, "km", "Maria", "Maria", 4, "km", "Maria", "Maria"
        ),
        "Bo walks 2 km to the market and meets nobody.",
        generate_text(2, 300),
    ]
    documents = create_documents_df(
        spark, enumerate(texts), "template", "hash", "item_id"
    )
    leaks = find_leaks(documents, spark.createDataFrame([(7, ITEM_TEXT)], ITEM_SCHEMA))
    assert {
        row.doc_id: (row.item_id, row.coverage, row.verbatim) for row in leaks.collect()
    } == {
        0: (7, 1.0, True),
        1: (7, 1.0, True),
        2: (7, 1.0, False),
    }
    flags = collect_by_id(flag_leaks(documents, leaks))
    assert [flags[n].contaminated for n in range(7)] == [True] * 3 + [False] * 4
    assert not any(
        operator in get_physical_plan(leaks)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_matched_token_counts_match_brute_force(spark):
    rng = random.Random(3)
    items = [words(100 + n, 10 + 4 * n) for n in range(10)]
    texts = []
    for n in range(80):
        item, start = rng.choice(items), rng.randint(0, 5)
        texts.append(
            words(n, 30) + item[start : start + rng.randint(5, 30)] + words(200 + n, 30)
        )
    expected = {}
    for n, tokens in enumerate(texts):
        ngrams = {tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)}
        for item_id, item in enumerate(items):
            covered = {
                i + k
                for i in range(len(item) - 7)
                if tuple(item[i : i + 8]) in ngrams
                for k in range(8)
            }
            if len(covered) >= 13 or len(covered) / len(item) >= 0.8:
                expected[n, item_id] = len(covered)
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEM_SCHEMA
    )
    leaks = find_leaks(
        create_documents_df(spark, enumerate(map(" ".join, texts))), benchmark
    ).collect()
    assert (
        expected
        and {(row.doc_id, row.item_id): row.matched_tokens for row in leaks} == expected
    )


def test_boilerplate_and_number_sequences_do_not_cause_join_explosion(spark):
    prefix = "which of the following best explains why this old rule"
    items = [
        f"{prefix} {generate_text(100 + n, 20)} {' '.join(map(str, range(n, n + 9)))}"
        for n in range(40)
    ]
    clean_texts = [
        f"{prefix} matters {' '.join(map(str, range(900 + n, 920 + n)))}"
        for n in range(50)
    ]
    documents = create_documents_df(
        spark,
        enumerate(
            [
                f"{prefix} {generate_text(107, 3)}",
                f"{prefix} {generate_text(107, 2)}",
                *clean_texts,
            ]
        ),
    )
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    assert {
        row.doc_id
        for row in find_window_hits(documents, benchmark, LeakRules()).collect()
    } == {0, 1}
    assert [row[:3] for row in find_leaks(documents, benchmark).collect()] == [
        (0, 7, 13)
    ]


def test_reports_leaks_for_all_items_sharing_a_template(spark):
    items = [
        (
            n,
            QUESTION_TEMPLATE.format(
                "Tom", n, "km", "Ann", "Tom", 99, "km", "Ann", "Tom"
            ),
        )
        for n in range(40)
    ]
    leaks = find_leaks(
        create_documents_df(spark, [(1, ITEM_TEXT)]),
        spark.createDataFrame(items, ITEM_SCHEMA),
    )
    assert {row.item_id: row.coverage for row in leaks.collect()} == dict.fromkeys(
        range(40), 1.0
    )


def test_detects_placeholder_heavy_questions_with_substituted_values(spark):
    # These questions are synthetic. In the last one, no 8-token window contains four non-placeholder words.
    money = "{} has {} dollars, {} has {} dollars and {} has {} dollars. Who has most?"
    mean = "What is the mean of {}, {}, {}, {}, {}, {} and {}?"
    sparse = "add {} km {} km plus {} km {} km minus {} km {} km times {}"
    items = [
        money.format("Tom", 3, "Ann", 5, "Bob", 7),
        mean.format(*range(7)),
        sparse.format(*range(7)),
    ]
    texts = [
        money.format("Li", 4, "Zoe", 9, "Kim", 2),
        mean.format(*range(10, 17)),
        sparse.format(*range(10, 17)),
    ]
    texts.append(money.format("Li", 4, "Li", 9, "Li", 2))
    documents = create_documents_df(
        spark,
        [
            (n, f"{generate_text(n, 20)} {text} {generate_text(9, 20)}")
            for n, text in enumerate(texts)
        ],
    )
    leaks = find_leaks(
        documents, spark.createDataFrame(list(zip([0, None, 2], items)), ITEM_SCHEMA)
    ).collect()
    assert {(row.doc_id, row.item_id, row.coverage, row.verbatim) for row in leaks} == {
        (0, 0, 1.0, False),
        (1, None, 1.0, False),
        (2, 2, 1.0, False),
    }


def test_numbers_match_only_when_contiguous_with_boilerplate(spark):
    def make_number_sequence(start):
        return " ".join(map(str, range(start, start + 20)))

    items = [
        (n, f"what is the mean of {make_number_sequence(100 * n)}") for n in range(20)
    ]
    texts = [
        items[3][1],
        f"what is the mean of 7 5 3 {generate_text(1, 30)} {make_number_sequence(9000)}",
    ]
    leaks = find_leaks(
        create_documents_df(spark, enumerate(texts)),
        spark.createDataFrame(items, ITEM_SCHEMA),
    ).collect()
    assert {(row.doc_id, row.item_id, row.coverage, row.verbatim) for row in leaks} == {
        (0, n, 1.0, n == 3) for n in range(20)
    }


def test_handles_edge_case_documents_and_items(spark):
    short_text = "which river flows past Vienna"
    sum_text = "add 1 2 3 4 5 6 7 8 9"
    benchmark = spark.createDataFrame(
        [
            (1, short_text),
            (1, short_text),
            (None, sum_text),
            (2, None),
            (3, ""),
            (4, "yes"),
        ],
        ITEM_SCHEMA,
    )
    rows = [
        (1, f"so {short_text}?"),
        (1, f"so {short_text}?"),
        (2, sum_text),
        (3, "add 9 8 7 6 5 4 3 2 1"),
        (4, None),
        (5, ""),
    ]
    documents = create_documents_df(spark, [*rows, (6, "yes"), (None, short_text)])
    leaks = find_leaks(documents, benchmark)
    assert sorted((row.doc_id, row.item_id) for row in leaks.collect()) == [
        (1, 1),
        (2, None),
    ]
    assert flag_leaks(documents, leaks).count() == 8
    assert (
        find_leaks(documents.limit(0), benchmark).count()
        == find_leaks(documents, benchmark.limit(0)).count()
        == 0
    )
