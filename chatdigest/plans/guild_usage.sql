-- Requests and distinct channels per guild and UTC day.
SELECT d.guild_id, CAST(timezone('UTC', u.ingested_at) AS DATE) AS day, count(*) AS requests,
       count(DISTINCT u.channel) AS channels
FROM usage_docs u JOIN channel_directory d ON d.channel = u.channel GROUP BY 1, 2
