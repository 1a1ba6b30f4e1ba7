"""Header cleaning: accents, collisions, tuple headers."""

from __future__ import annotations

from surveylake.operators.headers import (
    clean_name,
    cleaned_names,
    dedupe_names,
    normalize_headers,
    tuple_header_text,
)


def test_plain_cleaning():
    assert clean_name("2.f_cargo_atual") == "2_f_cargo_atual"
    assert clean_name("__A__b__") == "a_b"
    assert clean_name("???") == ""


def test_accented_letters_become_separators():
    assert clean_name("Você usa?") == "voc_usa"
    assert clean_name("Opções") == "op_es"


def test_collisions_caused_by_cleaning():
    assert cleaned_names(["a b", "a-b", "A.B"]) == ["a_b", "a_b_1", "a_b_2"]


def test_generated_suffix_never_collides():
    assert cleaned_names(["a!", "a?", "a 1"]) == ["a", "a_1", "a_1_1"]
    assert dedupe_names(["a", "a", "a_1"]) == ["a", "a_1", "a_1_1"]
    assert dedupe_names(["a_1", "a", "a"]) == ["a_1", "a", "a_2"]


def test_tuple_headers():
    assert tuple_header_text("('P9_z ', 'Cargo Atual')") == "Cargo Atual"
    assert cleaned_names(["('P9_z ', 'Cargo Atual')"], "tuple") == ["cargo_atual"]
    assert cleaned_names(["('P1', 'x', 'y')", "('P2', 7)"], "tuple") == ["x", "7"]
    assert cleaned_names(["('P3',)", "['P4', 'x']"], "tuple") == ["p3", "p4_x"]
    assert cleaned_names(["('P5', 'it's')", "Plain name"], "tuple") == ["p5_it_s", "plain_name"]


def test_plain_style_ignores_tuples():
    assert cleaned_names(["('P1', 'x')"], "plain") == ["p1_x"]


def test_names_are_unique_for_any_header_row():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text(max_size=6), max_size=12))
    def check(headers):
        names = cleaned_names(headers)
        assert len(names) == len(set(names)) == len(headers)

    check()


def test_normalize_headers_renames_by_position(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["x.y", "X Y", "z"])
    out = normalize_headers(df)
    assert out.columns == ["x_y", "x_y_1", "z"]
    assert out.collect()[0] == (1, 2, 3)
