SELECT season, tmid, lgid,
       won / nullif(won + lost, 0) AS games_ratio,
       homew / nullif(homew + homel, 0) AS home_ratio,
       awayw / nullif(awayw + awayl, 0) AS away_ratio,
       confw / nullif(confw + confl, 0) AS conf_ratio,
       (o_pts / nullif(o_fga + 0.44::DOUBLE * o_fta, 0) + (o_fgm + o_3pm) / nullif(o_fga + o_3pa, 0)
        + o_asts / nullif(o_to + 1, 0) + o_oreb) / nullif(gp, 0) AS offense,
       ((d_fgm + d_3pm) / nullif(d_fga + 0.44::DOUBLE * d_fta, 0)
        + (d_fgm + d_3pm) / nullif(d_fga + d_3pa, 0)
        + d_dreb + d_stl + d_blk - d_pts) / nullif(gp, 0) AS defense,
       CASE WHEN firstround IS NULL THEN 0 WHEN firstround = 'L' THEN 0.5
            WHEN semis = 'L' THEN 1.5 WHEN finals = 'L' THEN 2.5 ELSE 3 END::DOUBLE AS progress,
       CASE playoff WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS playoff
FROM (SELECT DISTINCT * FROM teams)
