"""Model tables built straight from the events of a tables directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapwright.plans import order_model
from snapwright.plans.current import current_orders
from snapwright.plans.snapshots import CURRENT_ORDERS_SQL, instant_sql


# Fields each table reads, so the current-snapshot shuffle carries only them.
ITEM_FIELDS = [
    "cod_vrne_prod", "nom_prod_orig", "txt_plae_otmz_url_prod", "nom_item", "nom_url_img_oril",
    "list_cod_loja_vend", "idt_venr", "vlr_prod", "vlr_oril", "vlr_prec_unit_brut", "vlr_oril_prod_unit_vrne",
    "vlr_prod_ofrt_desc", "vlr_desc_finn_unit_item", "vlr_fina_esto_item", "txt_plae_otmz_url_item",
]
SHIPMENT_FIELDS = [
    "cod_tipo_entg", "objt_sub_stat_envo", "nom_stat_entg", "cod_venr", "objt_carg_fatm", "objt_des_stat_rtmt",
    "dat_emis_cpvt",
]
FACT_KEEP = ["dat_hor_tran", "idt_loja", "cod_idef_clie", "stat_pgto", "stat_pedi", "cod_aces_tokn", "objt_des_rsum"]
FACT_FIELDS = {
    "list_item_pedi": [
        "cod_vrne_prod", "cod_ofrt_ineo_requ", "vlr_fret", "vlr_desc_envo", "vlr_totl_fret", "dat_hor_esda_entg_item",
        "qtd_item_pedi", "des_moda_entg_item", "qtd_dia_prz_entg", "nom_oped_empr", "idt_venr",
    ],
    "list_envo": ["cod_tipo_entg", "cod_venr", "nom_stat_entg", "list_item_envo"],
    "list_prmo": ["cod_prmo"],
    "objt_clie": ["cod_rfrc_clie"],
}
HEADER_KEEP = ["dat_hor_tran", "stat_pgto", "stat_pedi", "objt_sub_stat_pedi", "idt_loja", "cod_idef_clie"]
HEADER_FIELDS = {
    "objt_clie": ["cod_rfrc_clie"],
    "list_item_pedi": ["cod_vrne_prod"],
    "list_envo": ["cod_tipo_entg"],
    "list_prmo": ["cod_prmo"],
    "objt_des_rsum": ["vlr_totl_pedi", "vlr_fina_pedi"],
}

# DuckDB reference SQL: the customer block of each current snapshot.
CUSTOMER_TABLE_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL})
SELECT objt_clie.cod_rfrc_clie AS id, objt_clie.nom_clie AS name, objt_clie.nom_ende_emai_clie AS email,
       objt_clie.objt_tel_clie.cod_area_tel AS phone_area_code,
       objt_clie.objt_tel_clie.cod_pais_tel AS phone_country_code,
       objt_clie.objt_tel_clie.num_tel_clie AS phone_number, objt_clie.nom_tipo_docm AS document,
       objt_clie.cod_tipo_pess AS type, txt_detl_idt_pedi_pgto AS order_id, event_time AS updated_at
FROM cur
"""


# DuckDB reference SQL: one order-level row per current snapshot.
ORDER_HEADER_TABLE_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL})
SELECT txt_detl_idt_pedi_pgto AS order_id, {instant_sql("dat_hor_tran")} AS created_at, event_time AS updated_at,
       num_ulti_vers_sist AS version, stat_pgto AS payment_status, stat_pedi AS order_status,
       objt_sub_stat_pedi.cod_sub_stat_pedi AS substatus_code, objt_sub_stat_pedi.nom_sub_stat_pedi AS substatus_name,
       idt_loja AS store_id, cod_idef_clie AS client_app, objt_clie.cod_rfrc_clie AS customer_id,
       CAST(coalesce(len(list_item_pedi), 0) AS INTEGER) AS n_lines,
       CAST(coalesce(len(list_envo), 0) AS INTEGER) AS n_shipments,
       CAST(coalesce(len(list_prmo), 0) AS INTEGER) AS n_promotions,
       objt_des_rsum.vlr_totl_pedi AS total, objt_des_rsum.vlr_fina_pedi AS final_price
FROM cur
"""

# DuckDB reference SQL: one row per warehouse allocation of each current line.
LINE_WAREHOUSE_TABLE_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
lines AS (
  SELECT c.txt_detl_idt_pedi_pgto AS order_id, u.l, CAST(u.i - 1 AS INTEGER) AS line_no
  FROM cur c, LATERAL (SELECT unnest(c.list_item_pedi) AS l, generate_subscripts(c.list_item_pedi, 1) AS i) u)
SELECT order_id, line_no, CAST(w.j - 1 AS INTEGER) AS position, l.cod_vrne_prod AS sku, l.idt_venr AS seller_id,
       w.x.cod_loja_vend AS warehouse_id, w.x.qtd_loja_item AS quantity
FROM lines, LATERAL (SELECT unnest(lines.l.list_cod_loja_vend) AS x,
                            generate_subscripts(lines.l.list_cod_loja_vend, 1) AS j) w
"""


# DuckDB reference SQL: distinct seller combinations over current lines.
SELLER_TABLE_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL})
SELECT DISTINCT u.l.idt_venr AS id, u.l.idt_vrne_venr AS sku_id, u.l.nom_venr AS name
FROM cur c, LATERAL (SELECT unnest(c.list_item_pedi) AS l) u
"""

# DuckDB reference SQL: one row per promotion applied in a current snapshot.
PROMOTION_TABLE_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL})
SELECT u.p.cod_prmo AS id, u.p.nom_prmo AS name, u.p.nom_tipo_desc AS discount_type,
       u.p.objt_cupo.cod_idef_cupo AS coupon_id, u.p.objt_cupo.nom_tipo_cupo AS coupon_type,
       u.p.objt_cupo.cod_cupo AS coupon_code, u.p.vlr_cnfg_desc AS value, u.p.vlr_aplc_desc AS value_applied,
       c.txt_detl_idt_pedi_pgto AS order_id, CAST(u.i - 1 AS INTEGER) AS position
FROM cur c, LATERAL (SELECT unnest(c.list_prmo) AS p, generate_subscripts(c.list_prmo, 1) AS i) u
"""


# DuckDB reference SQL: the address block of each current snapshot with its
# key, SHA-256 of the JSON array ["delivery_address", order id].
DELIVERY_ADDRESS_TABLE_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL})
SELECT sha256(to_json(['delivery_address', txt_detl_idt_pedi_pgto])) AS id,
       objt_ende_entg_pedi.nom_pess AS receiver_name, objt_ende_entg_pedi.nom_logr_ende_entg AS street,
       objt_ende_entg_pedi.nom_cida_ende_entg AS city, objt_ende_entg_pedi.sig_uf AS short_state,
       objt_ende_entg_pedi.nom_estd AS state, objt_ende_entg_pedi.num_logr_ende_entg AS number,
       objt_ende_entg_pedi.cod_cep AS zip_code, objt_ende_entg_pedi.cod_pais_resd AS country_code,
       objt_ende_entg_pedi.nom_cmpl_ende_entg AS complement, objt_ende_entg_pedi.nom_bair_ende_entg AS neighborhood,
       txt_detl_idt_pedi_pgto AS order_id
FROM cur
"""

# DuckDB reference SQL: a shipment's key, SHA-256 of ["shipment", order id,
# "code:<cod_tipo_entg>" or "pos:<position>"] and, if n_earlier shipments of the
# order have the same code, that number.
_SHIPMENT_KEY_SQL = """
sha256(CASE WHEN s.cod_tipo_entg IS NOT NULL AND n_earlier > 0
            THEN to_json(['shipment', order_id, 'code:' || s.cod_tipo_entg, CAST(n_earlier AS VARCHAR)])
            ELSE to_json(['shipment', order_id, coalesce('code:' || s.cod_tipo_entg, 'pos:' || CAST(position AS VARCHAR))]) END)"""
_SHIPMENTS_SQL = """
  SELECT c.txt_detl_idt_pedi_pgto AS order_id, u.s AS s, CAST(u.i - 1 AS INTEGER) AS position,
         row_number() OVER (PARTITION BY c.txt_detl_idt_pedi_pgto, u.s.cod_tipo_entg ORDER BY u.i) - 1 AS n_earlier
  FROM cur c, LATERAL (SELECT unnest(c.list_envo) AS s, generate_subscripts(c.list_envo, 1) AS i) u"""

# DuckDB reference SQL: one row per shipment.
SHIPMENT_TABLE_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
s AS ({_SHIPMENTS_SQL})
SELECT {_SHIPMENT_KEY_SQL} AS id,
       s.objt_sub_stat_envo.cod_sub_stat_entg AS substatus_code, s.objt_sub_stat_envo.nom_sub_stat_entg AS substatus_reason,
       s.nom_stat_entg AS status, s.cod_venr AS seller_id, s.objt_carg_fatm.cod_nota_fisc AS billing_number,
       s.objt_carg_fatm.cod_srie AS billing_serial, s.objt_carg_fatm.txt_xml_oper AS billing_xml_content,
       s.objt_carg_fatm.dat_emis_nail AS billing_issue_date, s.objt_des_stat_rtmt.dat_envo_rtmt AS tracking_send_date,
       s.objt_des_stat_rtmt.nom_trtd AS tracking_carrier, s.objt_des_stat_rtmt.des_moda_entg AS tracking_delivery_method,
       s.dat_emis_cpvt AS delivered_date, s.objt_des_stat_rtmt.prco_rtmt AS tracking_protocol, order_id, position
FROM s
"""


# DuckDB reference SQL: shipped items of the current snapshots, each with its
# shipment (one row per shipped item, keys as in the shipment table).
_SHIPPED_ITEMS_SQL = f"""
ships AS (SELECT order_id, s, position AS shipment_position, {_SHIPMENT_KEY_SQL} AS shipment_id FROM ({_SHIPMENTS_SQL})),
items AS (
  SELECT order_id, shipment_position, shipment_id, s.cod_venr AS seller_id, v.it AS it,
         CAST(v.j - 1 AS INTEGER) AS position,
         sha256(to_json(['item_shipment', shipment_id, CAST(v.j - 1 AS VARCHAR)])) AS id
  FROM ships, LATERAL (SELECT unnest(ships.s.list_item_envo) AS it,
                              generate_subscripts(ships.s.list_item_envo, 1) AS j) v)"""

# DuckDB reference SQL: the item-shipment table.
ITEM_SHIPMENT_TABLE_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),{_SHIPPED_ITEMS_SQL}
SELECT id, it.cod_prod AS item_id, shipment_id, seller_id,
       it.objt_sub_stat_item.cod_sub_stat_item AS substatus_code,
       it.objt_sub_stat_item.nom_sub_stat_item AS substatus_reason, it.dat_hor_cria_item_entg AS created_at,
       it.dat_hor_atui_item_entg AS updated_at, it.qtd_prod AS quantity, it.stat_entg AS status,
       order_id, shipment_position, position
FROM items
"""

def fact_sql(snapshots_sql: str) -> str:
    """DuckDB reference SQL: the fact over a snapshot query (one row per
    order with the event fields and ``event_time``), each line linked to the
    first shipped item (shipment, then item position) with its SKU and seller."""
    return f"""
WITH cur AS ({snapshots_sql}),{_SHIPPED_ITEMS_SQL},
lines AS (
  SELECT c.*, u.l AS l, CAST(u.i - 1 AS INTEGER) AS line_no
  FROM cur c, LATERAL (SELECT unnest(c.list_item_pedi) AS l, generate_subscripts(c.list_item_pedi, 1) AS i) u),
links AS (
  SELECT l.txt_detl_idt_pedi_pgto AS order_id, l.line_no, i.id,
         row_number() OVER (PARTITION BY l.txt_detl_idt_pedi_pgto, l.line_no
                            ORDER BY i.shipment_position, i.position) AS rn
  FROM lines l JOIN items i
    ON i.order_id = l.txt_detl_idt_pedi_pgto AND i.it.cod_prod = l.l.cod_vrne_prod AND i.seller_id = l.l.idt_venr)
SELECT l.txt_detl_idt_pedi_pgto || l.l.cod_vrne_prod AS id, l.txt_detl_idt_pedi_pgto AS order_id,
       l.l.cod_vrne_prod AS item_id, l.l.cod_ofrt_ineo_requ AS offer_id, l.l.vlr_fret AS shipping_cost,
       l.l.vlr_desc_envo AS shipping_discount, l.l.vlr_totl_fret AS final_shipping_cost,
       l.l.dat_hor_esda_entg_item AS estimated_exact_date_iso, l.l.qtd_item_pedi AS item_quantity,
       l.l.des_moda_entg_item AS delivery_method_name, l.l.qtd_dia_prz_entg AS estimated_business_days,
       l.l.nom_oped_empr AS logistics_provider_name, l.idt_loja AS store_id, l.cod_idef_clie AS client_id,
       l.stat_pgto AS payment_status, l.objt_des_rsum.num_item AS summary_items,
       l.objt_des_rsum.vlr_totl_pedi AS summary_total, l.objt_des_rsum.vlr_totl_desc AS summary_total_price_discount,
       l.objt_des_rsum.vlr_cust_totl_envo AS summary_total_shipping_cost,
       l.objt_des_rsum.vlr_desc_totl_envo AS summary_total_shipping_discount,
       l.objt_des_rsum.qtd_maxi_temp_envo AS summary_max_shipping_time,
       l.objt_des_rsum.vlr_desc_conc_pedi AS summary_orders_discount, l.objt_des_rsum.vlr_fina_pedi AS summary_final_price,
       l.cod_aces_tokn AS verify_token, {instant_sql("l.dat_hor_tran")} AS created_at, l.event_time AS updated_at,
       sha256(to_json(['delivery_address', l.txt_detl_idt_pedi_pgto])) AS delivery_address_id,
       k.id AS item_shipment_id, l.objt_clie.cod_rfrc_clie AS customer_id,
       l.list_prmo[1].cod_prmo AS promotion_id, l.line_no, l.stat_pedi AS order_status
FROM lines l LEFT JOIN (SELECT * FROM links WHERE rn = 1) k
  ON k.order_id = l.txt_detl_idt_pedi_pgto AND k.line_no = l.line_no
"""


# DuckDB reference SQL: the fact over the current snapshots of the events.
ORDER_ITEM_TABLE_SQL = fact_sql(CURRENT_ORDERS_SQL)


def customer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer table: the customer block of each current snapshot, one row per order."""
    return order_model.customer(current_orders(spark, tables_dir, ["objt_clie"], None))


def delivery_address_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery-address table, one row per order, with an id derived from the order."""
    return order_model.delivery_address(current_orders(spark, tables_dir, ["objt_ende_entg_pedi"], None))


def seller_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller table: distinct seller id, seller SKU and name over all current lines."""
    return order_model.seller(current_orders(spark, tables_dir, [], {"list_item_pedi": ["idt_venr", "idt_vrne_venr", "nom_venr"]}))


def item_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item table: one row per line of each current snapshot, with warehouses and prices."""
    return order_model.item(current_orders(spark, tables_dir, [], {"list_item_pedi": ITEM_FIELDS}))


def promotion_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion table: one row per promotion applied in a current snapshot, with its coupon."""
    return order_model.promotion(current_orders(spark, tables_dir, ["list_prmo"], None))


def shipment_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment table: one row per shipment of each current snapshot, with a stable id."""
    return order_model.shipment(current_orders(spark, tables_dir, [], {"list_envo": SHIPMENT_FIELDS}))


def item_shipment_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-shipment table: one row per shipped item, linked to its shipment and seller."""
    return order_model.item_shipment(current_orders(spark, tables_dir, [], {"list_envo": ["cod_tipo_entg", "cod_venr", "list_item_envo"]}))


def order_item_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table: one row per line of each current snapshot, linked to the dimensions."""
    return order_model.order_item(current_orders(spark, tables_dir, FACT_KEEP, FACT_FIELDS))


def order_header_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order header: one row per current order with statuses, counts and totals."""
    return order_model.order_header(current_orders(spark, tables_dir, HEADER_KEEP, HEADER_FIELDS))


def line_warehouse_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-warehouse table: one row per warehouse allocation of each current line."""
    return order_model.line_warehouse(current_orders(spark, tables_dir, [], {"list_item_pedi": ["cod_vrne_prod", "idt_venr", "list_cod_loja_vend"]}))
