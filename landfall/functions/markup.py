"""XML helpers evaluated in Arrow batches.

Spark's ``xpath_*`` functions raise on malformed input and cannot say why a
document is rejected, so well-formedness and the few element lookups the jobs
need are done with the standard library's XML parser, one Arrow batch at a time.
Each helper only decodes one document into a small struct; filtering, joining
and typing of the results stay on the JVM.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall._shipping import ship_with_tasks

RDF_NS = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
TAG_NS = "http://tags.example.net/pred/"
COMPANY_TYPE = "http://tags.example.net/type/er/Company"

BODY_TYPE = T.StructType([
    T.StructField("body", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def _body_of(xml: str | None) -> tuple[str | None, str | None]:
    if xml is None:
        return None, "malformed"
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return None, "malformed"
    body = root.find("Body")
    if body is None:
        return None, "no_body"
    if not body.text:
        return None, "empty_body"
    return body.text.strip(), None


@F.pandas_udf(BODY_TYPE)
def _parse_bodies(xml: pd.Series) -> pd.DataFrame:
    out = [_body_of(x) for x in xml]
    return pd.DataFrame({"body": [b for b, _ in out], "reason": [r for _, r in out]})


# Marked so that the planner keeps one evaluation when a filter and a value both use it.
_article_body = _parse_bodies.asNondeterministic()


def article_body(xml) -> Column:
    """struct(body, reason): stripped leading text of the root's first direct Body child.

    reason is 'malformed', 'no_body' or 'empty_body' when there is no body.
    """
    return _article_body(F.col(xml) if isinstance(xml, str) else xml)


DESCRIPTION_TYPE = T.StructType([
    T.StructField("desc_pos", T.IntegerType()),
    T.StructField("type_uri", T.StringType()),
    T.StructField("org_perm_id", T.StringType()),
    T.StructField("org_name", T.StringType()),
    T.StructField("ticker_raw", T.StringType()),
    T.StructField("ispublic_raw", T.StringType()),
])

RESPONSE_TYPE = T.StructType([
    T.StructField("well_formed", T.BooleanType()),
    T.StructField("descriptions", T.ArrayType(DESCRIPTION_TYPE)),
])


def _text_of(elem: ET.Element, local: str) -> str | None:
    child = elem.find(f"{{{TAG_NS}}}{local}")
    if child is None:
        return None
    return child.text or ""


def _descriptions(rdf_xml: str | None, company_type: str) -> tuple[bool, list[dict]]:
    if rdf_xml is None:
        return False, []
    try:
        root = ET.fromstring(rdf_xml)
    except ET.ParseError:
        return False, []
    out = []
    for desc in root.findall(f"{{{RDF_NS}}}Description"):
        first_type = desc.find(f"{{{RDF_NS}}}type")
        uri = None if first_type is None else first_type.get(f"{{{RDF_NS}}}resource")
        if uri != company_type:
            continue
        out.append({
            "desc_pos": len(out) + 1,
            "type_uri": uri,
            "org_perm_id": _text_of(desc, "permid"),
            "org_name": _text_of(desc, "name"),
            "ticker_raw": _text_of(desc, "ticker"),
            "ispublic_raw": _text_of(desc, "ispublic"),
        })
    return True, out


def company_descriptions(rdf_xml, company_type: str = COMPANY_TYPE) -> Column:
    """struct(well_formed, descriptions): top-level company descriptions of a response.

    A description is a company when its first rdf:type names ``company_type``.
    Element texts are kept as written; an absent element gives null, an empty one ''.
    """

    @F.pandas_udf(RESPONSE_TYPE)
    def parse(docs: pd.Series) -> pd.DataFrame:
        parsed = [_descriptions(d, company_type) for d in docs]
        return pd.DataFrame({"well_formed": [ok for ok, _ in parsed], "descriptions": [d for _, d in parsed]})

    # Marked so that the planner keeps one evaluation when several columns use it.
    return parse.asNondeterministic()(F.col(rdf_xml) if isinstance(rdf_xml, str) else rdf_xml)


ship_with_tasks(__name__)
