"""Change sets and the event history without personal data."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import functions as F

from snapwright.operators.changes import apply_changes, change_set
from snapwright.plans import deliver
from tests.made_up import events, instant


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_changes_turn_the_old_table_into_the_new_one(spark):
    schema = "k int, n int, v string"
    old = spark.createDataFrame([(1, 0, "a"), (2, 0, None), (3, 0, "c"), (4, 0, "d")], schema)
    new = spark.createDataFrame([(1, 0, "a"), (2, 0, None), (3, 0, "x"), (5, 0, None)], schema)
    changes = change_set(old, new, ["k", "n"])
    assert rows(changes) == [(3, 0, "x", "update"), (4, 0, "d", "delete"), (5, 0, None, "insert")]
    assert rows(apply_changes(old, changes, ["k", "n"])) == rows(new)
    assert change_set(new, new, ["k", "n"]).isEmpty()


def test_keyed_hash_is_hmac_sha256(spark):
    names = [("",), ("é",), ("x" * 300,), (None,)]
    for secret in ("s", "long" * 40):
        got = [r[0] for r in spark.createDataFrame(names, "n string").select(deliver.keyed_hash(F.col("n"), secret)).collect()]
        assert got == [None if n is None else hmac.new(secret.encode(), n.encode(), hashlib.sha256).hexdigest() for (n,) in names]


def test_no_personal_value_is_left_at_any_depth(spark):
    # Made-up personal data; every such value starts with "secret".
    person = {"cod_rfrc_clie": "secret-id", "nom_clie": "secret", "nom_ende_emai_clie": "secret@x", "nom_tipo_docm": "secret", "cod_tipo_pess": "F",
              "objt_tel_clie": {"cod_tel_clie": "secret", "num_tel_clie": "secret"}}
    address = {f: "secret" for f in deliver.PERSONAL["objt_ende_entg_pedi"]} | {"sig_uf": "SP"}
    ship = [{"cod_venr": "v", "objt_carg_fatm": {"cod_nota_fisc": "n", "txt_xml_oper": "secret"}}, {"cod_venr": "w"}]
    row = {"txt_detl_idt_pedi_pgto": "o", "dat_atui": instant(0), "cod_aces_tokn": "secret", "objt_clie": person, "objt_ende_entg_pedi": address, "list_envo": ship}
    given = events(spark, [{"file_name": "a", **row}, {"file_name": "a", **row}, {"file_name": "b", "txt_detl_idt_pedi_pgto": "o2"}])
    out = deliver.without_personal_data(given, "key").orderBy("file_name")
    assert out.schema.simpleString() == given.schema.simpleString()
    texts = [r[0] for r in out.select(F.to_json(F.struct("*"))).collect()]
    assert len(texts) == 2 and not any("secret" in t for t in texts)
    first, second = out.collect()
    assert first.list_envo[0].objt_carg_fatm.cod_nota_fisc == "n" and first.list_envo[1].objt_carg_fatm is None
    assert first.objt_clie.cod_rfrc_clie == hmac.new(b"key", b"secret-id", hashlib.sha256).hexdigest() and second.objt_clie is None
