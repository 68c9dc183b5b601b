WITH trends AS ${topic_trends}
SELECT topic, year,
       coalesce(regional.n_articles, 0) AS regional_count, coalesce(regional.share, 0) AS regional_share,
       coalesce(world.n_articles, 0) AS world_count, coalesce(world.share, 0) AS world_share
FROM (FROM trends WHERE corpus = 'regional') AS regional
FULL JOIN (FROM trends WHERE corpus = 'world') AS world USING (topic, year)
