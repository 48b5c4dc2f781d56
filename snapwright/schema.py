"""Explicit schemas of order events and of the stored order state.

Every field is nullable. Names keep the abbreviated Portuguese of the
upstream producer: ``objt_`` struct, ``list_`` array, ``cod_``/``idt_`` code or
id, ``nom_`` name, ``dat_`` date text, ``vlr_`` amount, ``qtd_`` quantity,
``stat_`` status.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

ORDER_KEY = "txt_detl_idt_pedi_pgto"
EVENT_TIME_TEXT = "dat_atui"
VERSION = "num_ulti_vers_sist"

# Event fields in the order the producer writes them (the order of the stored
# order_events table and of the state's ``event`` struct).
EVENT_DDL = """
txt_detl_idt_pedi_pgto string,
dat_atui string,
dat_hor_tran string,
num_ulti_vers_sist string,
cod_aces_tokn string,
cod_idef_clie string,
idt_loja string,
stat_pgto string,
stat_pedi string,
objt_sub_stat_pedi struct<cod_sub_stat_pedi:string,nom_sub_stat_pedi:string>,
list_desc_item_pedi array<string>,
objt_clie struct<cod_rfrc_clie:string,nom_clie:string,nom_ende_emai_clie:string,nom_tipo_docm:string,
  cod_tipo_pess:string,
  objt_tel_clie:struct<cod_tel_clie:string,cod_area_tel:string,cod_pais_tel:string,num_tel_clie:string>>,
objt_ende_entg_pedi struct<nom_pess:string,nom_logr_ende_entg:string,num_logr_ende_entg:string,
  nom_cmpl_ende_entg:string,nom_bair_ende_entg:string,nom_cida_ende_entg:string,sig_uf:string,nom_estd:string,
  cod_cep:string,cod_pais_resd:string>,
objt_des_rsum struct<num_item:double,qtd_maxi_temp_envo:double,vlr_totl_pedi:double,vlr_totl_desc:double,
  vlr_desc_conc_pedi:double,vlr_cust_totl_envo:double,vlr_desc_totl_envo:double,vlr_fina_pedi:double>,
list_item_pedi array<struct<cod_vrne_prod:string,cod_ofrt_ineo_requ:string,nom_item:string,nom_prod_orig:string,
  txt_plae_otmz_url_item:string,txt_plae_otmz_url_prod:string,nom_url_img_oril:string,idt_venr:string,
  nom_venr:string,idt_vrne_venr:string,qtd_item_pedi:bigint,vlr_prod:double,vlr_oril:double,
  vlr_prec_unit_brut:double,vlr_oril_prod_unit_vrne:double,vlr_prod_ofrt_desc:double,
  vlr_desc_finn_unit_item:double,vlr_fina_esto_item:double,vlr_fret:double,vlr_desc_envo:double,
  vlr_totl_fret:double,des_moda_entg_item:string,nom_oped_empr:string,qtd_dia_prz_entg:bigint,
  dat_hor_esda_entg_item:string,
  list_cod_loja_vend:array<struct<cod_loja_vend:string,qtd_loja_item:bigint>>>>,
list_envo array<struct<cod_tipo_entg:string,cod_venr:string,nom_stat_entg:string,dat_emis_cpvt:string,
  objt_sub_stat_envo:struct<cod_sub_stat_entg:string,nom_sub_stat_entg:string>,
  objt_carg_fatm:struct<cod_nota_fisc:string,cod_srie:string,txt_xml_oper:string,dat_emis_nail:string>,
  objt_des_stat_rtmt:struct<nom_trtd:string,des_moda_entg:string,prco_rtmt:string,dat_envo_rtmt:string>,
  list_item_envo:array<struct<cod_prod:string,cod_prod_venr:string,qtd_prod:bigint,stat_entg:string,
    objt_sub_stat_item:struct<cod_sub_stat_item:string,nom_sub_stat_item:string>,
    dat_hor_cria_item_entg:string,dat_hor_atui_item_entg:string>>>>,
list_prmo array<struct<cod_prmo:string,nom_prmo:string,nom_apli_prmo:string,nom_tipo_desc:string,
  vlr_cnfg_desc:double,vlr_aplc_desc:double,
  objt_cupo:struct<cod_idef_cupo:string,nom_tipo_cupo:string,cod_cupo:string>>>
"""


def event_schema() -> StructType:
    """The event as a StructType, every field nullable."""
    return StructType.fromDDL(" ".join(EVENT_DDL.split()))


def event_fields() -> list[str]:
    return [f.name for f in event_schema().fields]


def state_event_schema() -> StructType:
    """The stored snapshot: the event with ``dat_atui`` already an instant."""
    fields = []
    for f in event_schema().fields:
        if f.name == EVENT_TIME_TEXT:
            fields.append(StructType.fromDDL("dat_atui timestamp").fields[0])
        else:
            fields.append(f)
    return StructType(fields)


# Columns of the stored state written by this library. The first three are the
# layout of an order_state table; the last two record where the winner came
# from (null when it came from an earlier state).
STATE_COLUMNS = [ORDER_KEY, "dat_atui", "event", "file_name", "arrived_at"]
