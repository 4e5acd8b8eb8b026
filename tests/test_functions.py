"""Column rules on rows built here, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from unifold.functions import (
    blank_to_null,
    classify_address_use,
    fold_accents,
    normalize_lower,
    normalize_upper,
    parse_given_names,
    parse_json_array,
    parse_mixed_date,
    recode_gender,
    recode_opposition,
    title_case,
)


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def apply(spark, values, fn):
    rows = one_col(spark, values).select("v", fn(F.col("v")).alias("r")).collect()
    return {r.v: r.r for r in rows}


def test_blank_to_null_strips_only_spaces(spark):
    got = apply(spark, ["  a  ", "   ", "", None, "\ta ", "a "], blank_to_null)
    assert got["  a  "] == "a"
    assert got["   "] is None and got[""] is None and got[None] is None
    assert got["\ta "] == "\ta"
    assert got["a "] == "a "


def test_blank_to_null_is_idempotent(spark):
    df = one_col(spark, ["  x ", " ", "\t", None, "a  b"])
    once = df.select(blank_to_null("v").alias("v"))
    twice = once.select(blank_to_null("v").alias("v"))
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_normalize_upper_order_of_steps(spark):
    got = apply(spark, ["  de la  Fontaine ", "\tM", "élodie", "Ñandú", "ÇA Va"], normalize_upper)
    assert got["  de la  Fontaine "] == "DE LA FONTAINE"
    assert got["\tM"] == " M"
    assert got["élodie"] == "ELODIE"
    assert got["Ñandú"] == "ÑANDÚ"
    assert got["ÇA Va"] == "CA VA"


def test_normalize_lower_and_title_case(spark):
    assert apply(spark, ["  LE  HAVRE "], normalize_lower)["  LE  HAVRE "] == "le havre"
    got = apply(spark, ["saint-aubrac", "LE  HAVREL", " orléans", None], title_case)
    assert got["saint-aubrac"] == "Saint-aubrac"
    assert got["LE  HAVREL"] == "Le Havrel"
    assert got[" orléans"] == "Orleans"
    assert got[None] is None


def test_fold_accents_keeps_length_and_other_letters(spark):
    got = apply(spark, ["ÉÈÊËÀÂÄÙÛÜÎÏÔÖÇ", "éèêëàâäùûüîïôöç", "ÑŒÁé"], fold_accents)
    assert got["ÉÈÊËÀÂÄÙÛÜÎÏÔÖÇ"] == "EEEEAAAUUUIIOOC"
    assert got["éèêëàâäùûüîïôöç"] == "eeeeaaauuuiiooc"
    assert got["ÑŒÁé"] == "ÑŒÁe"


def test_parse_mixed_date_is_strict(spark):
    got = apply(
        spark,
        ["2001-11-02", "02/11/2001", "02-11-2001", "2001/11/02", " 2001-11-02", "2001-1-02",
         "01-11-02", "20011102", "31/02/1990", "2001-11-02 10:00", "", None, "29/02/2024"],
        parse_mixed_date,
    )
    d = dt.date(2001, 11, 2)
    assert got["2001-11-02"] == got["02/11/2001"] == got["02-11-2001"] == got["2001/11/02"] == d
    for bad in [" 2001-11-02", "2001-1-02", "01-11-02", "20011102", "31/02/1990", "2001-11-02 10:00", "", None]:
        assert got[bad] is None, bad
    assert got["29/02/2024"] == dt.date(2024, 2, 29)


def test_recode_gender(spark):
    # made-up codes as a source system could send them
    got = apply(spark, ["M", "h", " Homme", "male", "1", "F ", " femme", "FEMALE", "2",
                        "Masculin", "Féminin", "X", "0", "\tM", None, ""], recode_gender)
    for k in ["M", "h", " Homme", "male", "1"]:
        assert got[k] == "male"
    for k in ["F ", " femme", "FEMALE", "2"]:
        assert got[k] == "female"
    for k in ["Masculin", "Féminin", "X", "0", "\tM", None, ""]:
        assert got[k] == "unknown"


def test_recode_opposition_letter_o_and_digit_zero(spark):
    got = apply(spark, ["O", "oui ", "TRUE", "1", "Opposé", "opposée", "N", "non", "false", "0",
                        "?", "NSP", " ", None, "peut-être"], recode_opposition)
    for k in ["O", "oui ", "TRUE", "1", "Opposé", "opposée"]:
        assert got[k] is True
    for k in ["N", "non", "false", "0"]:
        assert got[k] is False
    for k in ["?", "NSP", " ", None, "peut-être"]:
        assert got[k] is None


def test_parse_json_array(spark):
    got = apply(spark, ['["a", 1, null]', "['x','y']", '"bare"', "Hugo", "[]", ' ["a"] ', '{"a":1}', '["a"', None], parse_json_array)
    assert got['["a", 1, null]'] == ["a", "1", None]
    assert got["['x','y']"] == ["x", "y"]
    assert got["[]"] == []
    assert got[' ["a"] '] == ["a"]
    for bad in ['"bare"', "Hugo", '{"a":1}', '["a"', None]:
        assert got[bad] is None


def test_given_names_cleaning_keeps_shape(spark):
    got = apply(spark, ['["JEAN-LUC","paul"]', '["Zoé"," "]', '["anne  marie","anne  marie"]', "[]"], parse_given_names)
    assert got['["JEAN-LUC","paul"]'] == ["Jean-luc", "Paul"]
    assert got['["Zoé"," "]'] == ["Zoé", None]
    assert got['["anne  marie","anne  marie"]'] == ["Anne  Marie", "Anne  Marie"]
    assert got["[]"] == []


def test_classify_address_use(spark):
    df = spark.createDataFrame(
        [("actuelle", None), ("ancienne", None), (" OLD ", None), ("domicile", "2030-01-01"), (None, None), ("", "bad")],
        "t string, e string",
    )
    rows = df.select("t", "e", classify_address_use(F.col("t"), parse_mixed_date("e")).alias("u")).collect()
    got = {(r.t, r.e): r.u for r in rows}
    assert got[("actuelle", None)] == "home"
    assert got[("ancienne", None)] == "old"
    assert got[(" OLD ", None)] == "old"
    assert got[("domicile", "2030-01-01")] == "old"
    assert got[(None, None)] == "home"
    assert got[("", "bad")] == "home"


def test_json_arrays_are_whole_texts_with_literal_numbers(spark):
    texts = ['["a"] junk', '["a"],["b"]', '["a"]]', "[1.50, 1e3, -2]", '["a,[1,2]", \'b"c\']', "[1 2]", '["a",]', "[true,null]"]
    wanted = [None, None, None, ["1.50", "1e3", "-2"], ["a,[1,2]", 'b"c'], None, None, ["true", None]]
    assert apply(spark, texts, parse_json_array) == dict(zip(texts, wanted))


def test_malformed_numbers_are_no_json(spark):
    texts = ["[2001-05-03]", "[1.2.3]", "[1-2]", "[01]", "[1.]", "[-]", "[0]", "[-0.5e+10, 20]"]
    assert apply(spark, texts, parse_json_array) == dict(zip(texts, [None] * 6 + [["0"], ["-0.5e+10", "20"]]))
