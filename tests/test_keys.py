"""Key expressions: composite keys and the name-based id."""

import unicodedata

import model
from keyfold.functions.keys import joined_key, name_uuid
from keyfold.functions.text import fold

SEEDS = {
    "Chocoramo:Ramo": "02e87ebc-4b55-33da-aba5-0488f57fa2c0",
    "Barra de Chocoramo:Ramo": "fd5f50d6-2f7c-3ea7-a6ab-c48d1d6b5127",
    "Gansito:Ramo": "3feaffb5-7137-31c4-90d6-b36724219745",
    "Caramelos:Noel": "46219e99-ff35-3957-a588-9f961e645ef9",
    "Chocoramo XL:Ramo": "8f35f3b9-f078-35c1-9ee2-6df3d0488fad",
    "Piña:Ramo": "09e1f341-5571-32f9-a67c-35632a554c33",
    ":": "853ae90f-0351-324b-973e-a615e6487517",
    "a:b": "d8160c9b-3dc2-3d4e-931a-eb4f45262155",
}


def test_name_uuid_vectors(spark):
    df = spark.createDataFrame([(s,) for s in SEEDS], "s string")
    got = {r["s"]: r["u"] for r in df.select("s", name_uuid("s").alias("u")).collect()}
    assert got == SEEDS
    assert all(model.uid(s) == u for s, u in SEEDS.items())


def test_name_uuid_keeps_unicode_form_and_case(spark):
    nfc = unicodedata.normalize("NFC", "Crème:B")
    nfd = unicodedata.normalize("NFD", "Crème:B")
    df = spark.createDataFrame([(nfc,), (nfd,), ("crème:B",), ("Crème :B",)], "s string")
    ids = [r[0] for r in df.select(name_uuid("s")).collect()]
    assert len(set(ids)) == 4
    assert ids == [model.uid(s) for s in (nfc, nfd, "crème:B", "Crème :B")]


def test_joined_key_treats_null_as_empty_and_does_not_escape(spark):
    df = spark.createDataFrame([("a:b", "c"), ("a", "b:c"), (None, None), ("x", None)], "n string, p string")
    keys = [r[0] for r in df.select(joined_key("n", "p")).collect()]
    assert keys == ["a:b:c", "a:b:c", ":", "x:"]


def test_fold():
    assert fold("  Crèmé  BRÛLÉE\t x ") == fold(unicodedata.normalize("NFC", "crèmé brûlée x"))
    assert fold(None) == ""
    assert fold("\u0390") == fold("\u0390".upper())  # a Greek letter that upper case takes apart
    assert fold("A  b") == fold("a b")
