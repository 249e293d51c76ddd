-- needs: vx50_symbols
SELECT DISTINCT request_id, symbol, source FROM (
  SELECT h.request_id, v.symbol, 'default' AS source
  FROM heatmap_requests h, vx50_symbols v
  WHERE h.symbols_raw IS NULL
     OR regexp_replace(h.symbols_raw, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') = ''
  UNION ALL
  SELECT request_id, upper(regexp_replace(item, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS symbol, 'typed'
  FROM (
    SELECT request_id, unnest(string_split(symbols_raw, ',')) AS item
    FROM heatmap_requests
    WHERE symbols_raw IS NOT NULL
      AND regexp_replace(symbols_raw, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') <> ''
  )
) WHERE symbol <> ''
