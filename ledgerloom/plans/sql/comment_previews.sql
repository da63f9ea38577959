-- First 30 code points of every version, '...' only when cut.
SELECT comment_id, client_id,
       CASE WHEN length(comment_text) > 30 THEN substr(comment_text, 1, 30) || '...' ELSE comment_text END AS preview,
       length(comment_text) > 30 AS is_cut
FROM entry_comments
