-- White-space-normalised text and lower-case word tokens per message with text.
SELECT row_pos,
       regexp_replace(regexp_replace(text, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS norm_text,
       regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS tokens,
       len(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'))::INTEGER AS token_count
FROM tweets WHERE text IS NOT NULL
