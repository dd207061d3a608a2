-- uses: approval_inbox_read
-- Of the named entities, only the everyday ones are spelled out here.
WITH pieces AS (
    SELECT source_file, landed_ts, regexp_extract_all(
        regexp_replace(coalesce(mail_body, ''),
                       '<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>|<[a-z/!?]("[^"]*"|[^>])*>',
                       chr(10), 'gis'),
        '&#?\w+;|&|[^&]+') AS pieces
    FROM approval_inbox_read WHERE status = 'ok'
), decoded AS (
    SELECT *, array_to_string([
        CASE WHEN p ILIKE '&#x%;' THEN chr(('0' || lower(p[3:-2]))::INT)
             WHEN p LIKE '&#%;' THEN chr(p[3:-2]::INT)
             ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': '''',
                                '&nbsp;': chr(160), '&pound;': chr(163)}[p], p) END
        FOR p IN pieces], '') AS text
    FROM pieces
), lines AS (
    SELECT *, [regexp_replace(l, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
               FOR l IN regexp_split_to_array(coalesce(text, ''), '[\r\n]')] AS stripped,
           [l FOR l IN stripped IF l <> '' AND NOT regexp_matches(
               lower(l), 'caution|external email|email-disclaimer|proprietary and confidential')] AS shown,
           list_position([regexp_matches(lower(l), '^(thanks|(best |kind )?regards|disclaimer'
               || '|this (message|e-?mail|transmission)|registered in england)\b') FOR l IN shown], true) AS sign_off,
           shown[:coalesce(sign_off - 1, len(shown))] AS kept
    FROM decoded
)
SELECT source_file, landed_ts, coalesce(array_to_string(kept, chr(10)), '') AS clean_body, len(kept)::INT AS line_count
FROM lines
