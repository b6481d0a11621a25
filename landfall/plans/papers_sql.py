"""Plain SQL statements of what the papers queries over ``paper_files`` return.

Written for DuckDB over views named after the tables; the tests compare the
Spark jobs with them.
"""

# Distinct JSON members whose content is a JSON object, with their parsed parts.
_OBJECTS = """
WITH files AS (
  SELECT archive, member, CASE WHEN json_valid(content) THEN content END AS content
  FROM (SELECT DISTINCT archive, member, content FROM paper_files WHERE lower(member) LIKE '%.json')),
objs AS (
  SELECT archive, member, content, json_extract_string(content, '$.paper_id') AS paper_id,
         split_part(regexp_extract(member, '[^/]*$'), '.', 1) AS base_id,
         json_keys(content) AS keys
  FROM files WHERE json_type(content) = 'OBJECT'),
authors AS (
  SELECT o.archive, o.member, o.paper_id, CAST(t.i + 1 AS INTEGER) AS author_pos,
         json_extract(o.content, '$.metadata.authors[' || t.i || ']') AS a
  FROM objs o, range(CAST(coalesce(json_array_length(o.content, '$.metadata.authors'), 0) AS BIGINT)) t(i)),
sections AS (
  SELECT o.archive, o.member, t.i AS pos, json_extract_string(o.content, '$.body_text[' || t.i || '].text') AS text
  FROM objs o, range(CAST(coalesce(json_array_length(o.content, '$.body_text'), 0) AS BIGINT)) t(i)),
texts AS (
  SELECT o.archive, o.member,
         CAST(coalesce(json_array_length(o.content, '$.body_text'), 0) AS INTEGER) AS n_sections,
         coalesce(bool_or(s.pos IS NOT NULL AND s.text IS NULL), false) AS has_null_section,
         CASE WHEN bool_or(s.pos IS NOT NULL AND s.text IS NULL) THEN NULL
              ELSE coalesce(string_agg(s.text, ' ' ORDER BY s.pos), '') END AS full_text
  FROM objs o LEFT JOIN sections s ON s.archive = o.archive AND s.member = o.member
  GROUP BY o.archive, o.member, o.content),
kept AS (
  SELECT o.*, t.full_text, json_extract_string(o.content, '$.metadata.title') AS title
  FROM objs o JOIN texts t USING (archive, member)
  WHERE list_has_all(o.keys, ['paper_id', 'metadata', 'body_text', 'ref_entries', 'back_matter', 'bib_entries'])
    AND o.base_id = o.paper_id AND NOT t.has_null_section
    AND coalesce(json_array_length(o.content, '$.metadata.authors'), 0) > 0),
paper_authors AS (
  SELECT k.paper_id, a.author_pos,
         concat_ws(' ', json_extract_string(a.a, '$.first'), json_extract_string(a.a, '$.last')) AS author_name,
         nullif(json_extract_string(a.a, '$.email'), '') AS author_email,
         k.title, k.full_text, k.archive || ':' || k.member AS meta_filename
  FROM kept k JOIN authors a USING (archive, member))
"""

PAPER_TITLE_SQL = _OBJECTS + """
SELECT archive, member, paper_id, json_extract_string(content, '$.metadata.title') AS title FROM objs
"""

FULL_TEXT_SQL = _OBJECTS + """
SELECT o.archive, o.member, o.paper_id, t.n_sections, t.has_null_section, t.full_text
FROM objs o JOIN texts t USING (archive, member)
"""

EXPLODE_AUTHORS_SQL = _OBJECTS + """
SELECT archive, member, paper_id, author_pos,
       json_extract_string(a, '$.first') AS first,
       coalesce(json_extract_string(a, '$.middle[*]'), []) AS middle,
       json_extract_string(a, '$.last') AS last,
       json_extract_string(a, '$.suffix') AS suffix,
       json_extract_string(a, '$.email') AS email
FROM authors
"""

AUTHOR_FIELDS_SQL = _OBJECTS + """
SELECT archive, member, author_pos,
       concat_ws(' ', json_extract_string(a, '$.first'), json_extract_string(a, '$.last')) AS author_name,
       nullif(json_extract_string(a, '$.email'), '') AS author_email
FROM authors
"""

PAPERS_AUTHORS_SQL = _OBJECTS + "SELECT * FROM paper_authors"

EMAIL_COUNT_SQL = _OBJECTS + """
SELECT count(*) AS n_author_rows, count(author_email) AS n_with_email FROM paper_authors
"""

EMAILS_PER_PAPER_SQL = _OBJECTS + """
SELECT meta_filename, any_value(paper_id) AS paper_id,
       list(author_email ORDER BY author_pos) AS emails, CAST(count(*) AS INTEGER) AS n_emails
FROM paper_authors WHERE author_email IS NOT NULL GROUP BY meta_filename
"""

EMAIL_COUNTRIES_SQL = _OBJECTS + """
, dom AS (
  SELECT meta_filename, author_pos, paper_id,
         CASE WHEN contains(author_email, '@')
              THEN lower(regexp_replace(regexp_extract(author_email, '@([^@]*)$', 1), '^\\s+|\\s+$', '', 'g')) END AS email_domain
  FROM paper_authors WHERE author_email IS NOT NULL)
SELECT d.meta_filename, d.author_pos, d.paper_id, d.email_domain, c.country_code
FROM dom d LEFT JOIN country_codes c ON lower(c.tld) = regexp_extract(d.email_domain, '[^.]*$')
"""

ID_MATCHES_FILENAME_SQL = _OBJECTS + """
SELECT archive, member, paper_id, base_id, base_id = paper_id AS matches
FROM objs WHERE json_type(content, '$.paper_id') = 'VARCHAR'
"""
