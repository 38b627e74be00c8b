SELECT conv_id,
    concat(string_agg(speaker || text, E'\n\n' ORDER BY turn NULLS LAST, role, text), E'\n\nAssistant:') AS prompt,
    count(speaker) AS turns_kept,
    count(*) - count(speaker) AS turns_dropped
FROM (SELECT conv_id, turn, coalesce(role, 'user') AS role, coalesce(text, '') AS text FROM conversations)
LEFT JOIN (VALUES ('system', 'System: '), ('user', 'User: '), ('assistant', 'Assistant: ')) speakers (role, speaker) USING (role)
GROUP BY conv_id
