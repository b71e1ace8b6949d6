SELECT season, tmid,
       any_value(COLUMNS(* EXCLUDE (season, tmid)) ORDER BY stint DESC, coachid)
FROM (
    SELECT *, won / nullif(won + lost, 0) AS wl_ratio,
           post_wins / nullif(post_wins + post_losses, 0) AS post_ratio
    FROM coaches
)
GROUP BY season, tmid
