"""The order model: eight tables built from the current order snapshots.

Every builder takes a *snapshot frame*: one row per order with the event
columns and ``event_time`` (the snapshot's instant). It comes either from
``current_snapshots`` over events or from the stored state (``state.as_snapshots``).
Builders are narrow projections and unnests, so they never shuffle, except
``seller`` which is a distinct. Keys are derived from content
(``functions.keys``), never from row counters, so they are equal across runs
and partitionings and the fact links to its dimensions without joins.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwright.functions.keys import line_id, stable_key
from snapwright.functions.time import parse_instant
from snapwright.operators.nested import count_elements, unnest
from snapwright.schema import ORDER_KEY

MODEL_TABLES = [
    "customer",
    "delivery_address",
    "seller",
    "item",
    "promotion",
    "shipment",
    "item_shipment",
    "order_item",
]


def delivery_address_key(order_id) -> F.Column:
    return stable_key(F.lit("delivery_address"), order_id)


def shipment_key(order_id, shipment_codes, position) -> F.Column:
    """From the order and the code of the shipment at ``position``, or from the
    position when the code is null; both tagged so the two can never meet. A code
    that earlier shipments of the order have gets their number as well."""
    code = F.get(shipment_codes, position)
    part = F.coalesce(F.concat(F.lit("code:"), code), F.concat(F.lit("pos:"), position.cast("string")))
    earlier = F.size(F.filter(F.slice(shipment_codes, F.lit(1), position), lambda c: c == code))
    return F.when(earlier > 0, stable_key(F.lit("shipment"), order_id, part, earlier)).otherwise(
        stable_key(F.lit("shipment"), order_id, part)
    )


def item_shipment_key(shipment_id, position) -> F.Column:
    return stable_key(F.lit("item_shipment"), shipment_id, position)


def customer(snapshots: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per order: the customer block of its snapshot, unchanged."""
    c = F.col("objt_clie")
    return snapshots.select(
        c["cod_rfrc_clie"].alias("id"),
        c["nom_clie"].alias("name"),
        c["nom_ende_emai_clie"].alias("email"),
        c["objt_tel_clie"]["cod_area_tel"].alias("phone_area_code"),
        c["objt_tel_clie"]["cod_pais_tel"].alias("phone_country_code"),
        c["objt_tel_clie"]["num_tel_clie"].alias("phone_number"),
        c["nom_tipo_docm"].alias("document"),
        c["cod_tipo_pess"].alias("type"),
        F.col(ORDER_KEY).alias("order_id"),
        F.col("event_time").alias("updated_at"),
        *carry,
    )


def delivery_address(snapshots: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per order: its delivery address with an id derived from the order."""
    a = F.col("objt_ende_entg_pedi")
    return snapshots.select(
        delivery_address_key(F.col(ORDER_KEY)).alias("id"),
        a["nom_pess"].alias("receiver_name"),
        a["nom_logr_ende_entg"].alias("street"),
        a["nom_cida_ende_entg"].alias("city"),
        a["sig_uf"].alias("short_state"),
        a["nom_estd"].alias("state"),
        a["num_logr_ende_entg"].alias("number"),
        a["cod_cep"].alias("zip_code"),
        a["cod_pais_resd"].alias("country_code"),
        a["nom_cmpl_ende_entg"].alias("complement"),
        a["nom_bair_ende_entg"].alias("neighborhood"),
        F.col(ORDER_KEY).alias("order_id"),
        *carry,
    )


def lines(snapshots: DataFrame, *extra: str) -> DataFrame:
    """One row per order line: order id, ``line_no`` and the ``line`` struct."""
    return unnest(snapshots, "list_item_pedi", [F.col(ORDER_KEY).alias("order_id"), *extra], "line", "line_no")


def seller(snapshots: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (seller id, seller SKU, seller name) over all lines (and
    ``carry`` columns, e.g. a partition column)."""
    sellers = F.transform(
        "list_item_pedi",
        lambda x: F.struct(x["idt_venr"].alias("id"), x["idt_vrne_venr"].alias("sku_id"), x["nom_venr"].alias("name")),
    )
    return snapshots.select(F.inline(sellers), *carry).distinct()


def item(snapshots: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per order line with product, seller, warehouses and prices."""
    ln = F.col("line")
    return lines(snapshots, *carry).select(
        ln["cod_vrne_prod"].alias("id"),
        ln["nom_prod_orig"].alias("product_name"),
        ln["txt_plae_otmz_url_prod"].alias("product_slug"),
        ln["nom_item"].alias("name"),
        ln["nom_url_img_oril"].alias("thumbnail"),
        ln["list_cod_loja_vend"]["cod_loja_vend"].alias("warehouse_id"),
        ln["idt_venr"].alias("seller_id"),
        ln["vlr_prod"].alias("price"),
        ln["vlr_oril"].alias("original_price"),
        ln["vlr_prec_unit_brut"].alias("unit_price"),
        ln["vlr_oril_prod_unit_vrne"].alias("unit_original_price"),
        ln["vlr_prod_ofrt_desc"].alias("price_discount"),
        ln["vlr_desc_finn_unit_item"].alias("unit_financial_discount"),
        ln["vlr_fina_esto_item"].alias("unit_reversl_value"),
        ln["txt_plae_otmz_url_item"].alias("slug"),
        "order_id",
        "line_no",
        *carry,
    )


def promotion(snapshots: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per promotion applied to an order, with its coupon."""
    p = F.col("promo")
    return unnest(snapshots, "list_prmo", [F.col(ORDER_KEY).alias("order_id"), *carry], "promo", "position").select(
        p["cod_prmo"].alias("id"),
        p["nom_prmo"].alias("name"),
        p["nom_tipo_desc"].alias("discount_type"),
        p["objt_cupo"]["cod_idef_cupo"].alias("coupon_id"),
        p["objt_cupo"]["nom_tipo_cupo"].alias("coupon_type"),
        p["objt_cupo"]["cod_cupo"].alias("coupon_code"),
        p["vlr_cnfg_desc"].alias("value"),
        p["vlr_aplc_desc"].alias("value_applied"),
        "order_id",
        "position",
        *carry,
    )


def shipments(snapshots: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per shipment: order id, ``position``, ``shipment`` struct and
    the shipment's stable ``shipment_id``."""
    codes = F.col("list_envo")["cod_tipo_entg"].alias("_codes")
    s = unnest(snapshots, "list_envo", [F.col(ORDER_KEY).alias("order_id"), *carry, codes], "shipment", "position")
    return s.withColumn("shipment_id", shipment_key(F.col("order_id"), F.col("_codes"), F.col("position"))).drop("_codes")


def shipment(snapshots: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per shipment with invoice and tracking."""
    s = F.col("shipment")
    sub, inv, trk = s["objt_sub_stat_envo"], s["objt_carg_fatm"], s["objt_des_stat_rtmt"]
    return shipments(snapshots, carry).select(
        F.col("shipment_id").alias("id"),
        sub["cod_sub_stat_entg"].alias("substatus_code"),
        sub["nom_sub_stat_entg"].alias("substatus_reason"),
        s["nom_stat_entg"].alias("status"),
        s["cod_venr"].alias("seller_id"),
        inv["cod_nota_fisc"].alias("billing_number"),
        inv["cod_srie"].alias("billing_serial"),
        inv["txt_xml_oper"].alias("billing_xml_content"),
        inv["dat_emis_nail"].alias("billing_issue_date"),
        trk["dat_envo_rtmt"].alias("tracking_send_date"),
        trk["nom_trtd"].alias("tracking_carrier"),
        trk["des_moda_entg"].alias("tracking_delivery_method"),
        s["dat_emis_cpvt"].alias("delivered_date"),
        trk["prco_rtmt"].alias("tracking_protocol"),
        "order_id",
        "position",
        *carry,
    )


def item_shipment(snapshots: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per item inside each shipment, linked to shipment and seller."""
    s = shipments(snapshots, carry).select(
        "order_id",
        *carry,
        F.col("position").alias("shipment_position"),
        "shipment_id",
        F.col("shipment")["cod_venr"].alias("seller_id"),
        F.posexplode(F.col("shipment")["list_item_envo"]).alias("position", "it"),
    )
    it = F.col("it")
    return s.select(
        item_shipment_key(F.col("shipment_id"), F.col("position")).alias("id"),
        it["cod_prod"].alias("item_id"),
        "shipment_id",
        "seller_id",
        it["objt_sub_stat_item"]["cod_sub_stat_item"].alias("substatus_code"),
        it["objt_sub_stat_item"]["nom_sub_stat_item"].alias("substatus_reason"),
        it["dat_hor_cria_item_entg"].alias("created_at"),
        it["dat_hor_atui_item_entg"].alias("updated_at"),
        it["qtd_prod"].alias("quantity"),
        it["stat_entg"].alias("status"),
        "order_id",
        "shipment_position",
        "position",
        *carry,
    )


def _shipped_items():
    """Every shipped item of the row's order, in shipment then item order,
    with its item-shipment id, as an array built inside the row."""
    order_id = F.col(ORDER_KEY)

    def per_shipment(s, sp):
        sid = shipment_key(order_id, F.col("list_envo")["cod_tipo_entg"], sp)
        items = F.transform(
            s["list_item_envo"],
            lambda it, p: F.struct(
                it["cod_prod"].alias("sku"),
                s["cod_venr"].alias("seller"),
                item_shipment_key(sid, p).alias("id"),
                s["nom_stat_entg"].alias("shipment_status"),
            ),
        )
        return F.coalesce(items, F.array())  # one null list would make the flattened one null

    return F.flatten(F.transform(F.coalesce(F.col("list_envo"), F.array()), per_shipment))


def order_item(snapshots: DataFrame, star_links: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """The fact: one row per order line with order totals, status, time and
    links to the dimensions. Links are computed inside each order's row.

    With ``star_links`` three more columns come along for star queries: the
    line's seller id, the order's delivery city and the status of the shipment
    holding the line's shipped item."""
    with_links = snapshots.select(
        "*",
        _shipped_items().alias("_shipped"),
        F.try_element_at(F.col("list_prmo"), F.lit(1))["cod_prmo"].alias("_first_promotion"),
    )
    exploded = with_links.select("*", F.posexplode("list_item_pedi").alias("line_no", "line"))
    ln = F.col("line")
    r = F.col("objt_des_rsum")
    matched = F.try_element_at(
        F.filter(
            "_shipped",
            lambda x: (x["sku"] == ln["cod_vrne_prod"]) & (x["seller"] == ln["idt_venr"]),
        ),
        F.lit(1),
    )
    first_match = matched["id"]
    links = []
    if star_links:
        links = [
            ln["idt_venr"].alias("line_seller_id"),
            F.col("objt_ende_entg_pedi")["nom_cida_ende_entg"].alias("delivery_city"),
            matched["shipment_status"].alias("shipment_status"),
        ]
    return exploded.select(
        line_id(F.col(ORDER_KEY), ln["cod_vrne_prod"]).alias("id"),
        F.col(ORDER_KEY).alias("order_id"),
        ln["cod_vrne_prod"].alias("item_id"),
        ln["cod_ofrt_ineo_requ"].alias("offer_id"),
        ln["vlr_fret"].alias("shipping_cost"),
        ln["vlr_desc_envo"].alias("shipping_discount"),
        ln["vlr_totl_fret"].alias("final_shipping_cost"),
        ln["dat_hor_esda_entg_item"].alias("estimated_exact_date_iso"),
        ln["qtd_item_pedi"].alias("item_quantity"),
        ln["des_moda_entg_item"].alias("delivery_method_name"),
        ln["qtd_dia_prz_entg"].alias("estimated_business_days"),
        ln["nom_oped_empr"].alias("logistics_provider_name"),
        F.col("idt_loja").alias("store_id"),
        F.col("cod_idef_clie").alias("client_id"),
        F.col("stat_pgto").alias("payment_status"),
        r["num_item"].alias("summary_items"),
        r["vlr_totl_pedi"].alias("summary_total"),
        r["vlr_totl_desc"].alias("summary_total_price_discount"),
        r["vlr_cust_totl_envo"].alias("summary_total_shipping_cost"),
        r["vlr_desc_totl_envo"].alias("summary_total_shipping_discount"),
        r["qtd_maxi_temp_envo"].alias("summary_max_shipping_time"),
        r["vlr_desc_conc_pedi"].alias("summary_orders_discount"),
        r["vlr_fina_pedi"].alias("summary_final_price"),
        F.col("cod_aces_tokn").alias("verify_token"),
        parse_instant("dat_hor_tran").alias("created_at"),
        F.col("event_time").alias("updated_at"),
        delivery_address_key(F.col(ORDER_KEY)).alias("delivery_address_id"),
        first_match.alias("item_shipment_id"),
        F.col("objt_clie")["cod_rfrc_clie"].alias("customer_id"),
        F.col("_first_promotion").alias("promotion_id"),
        F.col("line_no"),
        F.col("stat_pedi").alias("order_status"),
        *links,
        *carry,
    )


def order_header(snapshots: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """A user-defined order-level table: statuses, channel, store, customer,
    element counts and totals, one row per order."""
    return snapshots.select(
        F.col(ORDER_KEY).alias("order_id"),
        parse_instant("dat_hor_tran").alias("created_at"),
        F.col("event_time").alias("updated_at"),
        F.col("num_ulti_vers_sist").alias("version"),
        F.col("stat_pgto").alias("payment_status"),
        F.col("stat_pedi").alias("order_status"),
        F.col("objt_sub_stat_pedi")["cod_sub_stat_pedi"].alias("substatus_code"),
        F.col("objt_sub_stat_pedi")["nom_sub_stat_pedi"].alias("substatus_name"),
        F.col("idt_loja").alias("store_id"),
        F.col("cod_idef_clie").alias("client_app"),
        F.col("objt_clie")["cod_rfrc_clie"].alias("customer_id"),
        count_elements("list_item_pedi").alias("n_lines"),
        count_elements("list_envo").alias("n_shipments"),
        count_elements("list_prmo").alias("n_promotions"),
        F.col("objt_des_rsum")["vlr_totl_pedi"].alias("total"),
        F.col("objt_des_rsum")["vlr_fina_pedi"].alias("final_price"),
        *carry,
    )


def line_warehouse(snapshots: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per warehouse allocation of each order line (two-level unnest)."""
    ln = F.col("line")
    w = lines(snapshots, *carry).select(
        *carry,
        "order_id",
        "line_no",
        ln["cod_vrne_prod"].alias("sku"),
        ln["idt_venr"].alias("seller_id"),
        F.posexplode(ln["list_cod_loja_vend"]).alias("position", "wh"),
    )
    return w.select(
        "order_id",
        "line_no",
        "position",
        "sku",
        "seller_id",
        F.col("wh")["cod_loja_vend"].alias("warehouse_id"),
        F.col("wh")["qtd_loja_item"].alias("quantity"),
        *carry,
    )


def invoice(snapshots: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """A user-defined invoice register: one row per shipment with an invoice
    number; an invoice over several shipments has several rows."""
    s = F.col("shipment")
    bill = s["objt_carg_fatm"]
    every = unnest(snapshots, "list_envo", [F.col(ORDER_KEY).alias("order_id"), *carry], "shipment", "shipment_position")
    return every.where(bill["cod_nota_fisc"].isNotNull()).select(
        "order_id",
        "shipment_position",
        s["cod_venr"].alias("seller_id"),
        bill["cod_nota_fisc"].alias("billing_number"),
        bill["cod_srie"].alias("billing_serial"),
        parse_instant(bill["dat_emis_nail"]).alias("issued_at"),
        *carry,
    )


# The eight tables of the model, in write order.
BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "customer": customer,
    "delivery_address": delivery_address,
    "seller": seller,
    "item": item,
    "promotion": promotion,
    "shipment": shipment,
    "item_shipment": item_shipment,
    "order_item": order_item,
}


def definitions(user_tables: dict[str, Callable[..., DataFrame]] | None = None) -> dict[str, Callable[..., DataFrame]]:
    """The eight tables and the user's own by name. A definition is a function
    of a snapshot frame that returns the table. In a model kept by month it also
    takes ``carry``, names of columns of the order to pass on to its rows, as the
    functions of this module do. Names are plain, and the eight are taken."""
    for name in user_tables or ():
        if name in BUILDERS or not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
            raise ValueError(f"a user-defined table cannot be named {name!r}")
    return BUILDERS | (user_tables or {})


def build(snapshots: DataFrame, extra: dict[str, Callable[..., DataFrame]] | None = None) -> dict[str, DataFrame]:
    """All model tables and the user-defined ones in ``extra`` from one snapshot frame."""
    return {name: define(snapshots) for name, define in definitions(extra).items()}
