"""Fixed schemas of the stored tables and of the fetched JSON bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

ACTIVITY_TYPE = "array<struct<codigo:string,descripcion:string,fecha:string>>"

# Directory of companies, one row per rut, in stored column order.
DIRECTORY_SCHEMA = [
    ("rut", "string"), ("razon_social", "string"), ("giro", "string"), ("region", "string"),
    ("comuna", "string"), ("representante_legal", "string"), ("nombre_fantasia", "string"),
    ("email_contacto", "string"), ("telefono", "string"), ("dominio_web", "string"),
    ("dominio_web_fuente", "string"), ("dominio_web_confidence", "decimal(4,3)"),
    ("actividades_economicas", ACTIVITY_TYPE), ("mp_codigo_empresa", "string"),
    ("enriquecido_por", "string"), ("score_completitud", "int"), ("tiene_marca", "boolean"),
    ("tiene_patente", "boolean"), ("niza_classes", "array<string>"), ("ipc_classes", "array<string>"),
    ("last_updated", "timestamp_ntz"), ("last_seen_at", "timestamp_ntz"),
    ("historial_last_sync", "timestamp_ntz"), ("status", "string"),
]
DIRECTORY_COLUMNS = [c for c, _ in DIRECTORY_SCHEMA]

# Stored purchase orders, one row per codigo.
ORDER_SCHEMA = [
    ("codigo", "string"), ("rut_proveedor", "string"), ("nombre", "string"), ("estado", "string"),
    ("codigo_estado", "int"), ("fecha_creacion", "timestamp_ntz"), ("monto_total", "decimal(15,2)"),
    ("moneda", "string"),
]
ORDER_COLUMNS = [c for c, _ in ORDER_SCHEMA]

# Tenders, one row per codigo_externo.
TENDER_SCHEMA = [
    ("codigo_externo", "string"), ("rut_proveedor", "string"), ("nombre", "string"), ("estado", "string"),
    ("codigo_estado", "int"), ("fecha_cierre", "timestamp_ntz"), ("monto_estimado", "decimal(15,2)"),
    ("moneda", "string"),
]
TENDER_COLUMNS = [c for c, _ in TENDER_SCHEMA]

# Fetched response bodies.
ORDER_LISTING_JSON = ("struct<Cantidad:int,FechaCreacion:string,Listado:array<struct<"
                      "Codigo:string,Nombre:string,CodigoEstado:int,Contacto:string,"
                      "CorreoContacto:string,FonoContacto:string,Total:double>>>")
ORDER_DETAIL_JSON = ("struct<Cantidad:int,Listado:array<struct<Codigo:string,Proveedor:struct<"
                     "MailContacto:string,FonoContacto:string,NombreContacto:string,"
                     "NombreProveedor:string,RutSucursal:string,Nombre:string>>>>")
TENDER_LISTING_JSON = ("struct<Cantidad:int,Listado:array<struct<CodigoExterno:string,Nombre:string,"
                       "CodigoEstado:int,FechaCierre:string>>>")
WHOIS_JSON = ("struct<registrant_name:string,org:string,name:string,registrar:string,"
              "creation_date:string,expiration_date:string>")
SEARCH_JSON = "array<struct<href:string,title:string>>"
FEEDBACK_JSON = "struct<email_contacto:string,telefono:string,representante_legal:string,dominio_web:string>"

# Values the directory gives a newly inserted company.
PROVIDER_TAGS = ["CHILECOMPRA_MASIVO", "MERCADOPUBLICO_API"]
STATUSES = ["ACTIVE", "INACTIVE", "REMOVED_FROM_SOURCE"]


def conform(df: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Select the schema's columns in order, cast to the stored types; a
    missing column becomes a typed null."""
    have = set(df.columns)
    return df.select(*[(F.col(c) if c in have else F.lit(None)).cast(t).alias(c) for c, t in schema])
