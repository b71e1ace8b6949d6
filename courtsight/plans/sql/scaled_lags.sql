-- Turns `scaled`, a table of cells that the including statement defines, back into lag columns.
SELECT * FROM scaled PIVOT (first(x) FOR feature IN (
    fg_pct_lag_1, fg_pct_lag_2, fg_pct_lag_3, fg_pct_lag_4, fg_pct_lag_5, fg_pct_lag_6,
    fg_pct_lag_7, ft_pct_lag_1, ft_pct_lag_2, ft_pct_lag_3, ft_pct_lag_4, ft_pct_lag_5,
    ft_pct_lag_6, ft_pct_lag_7, ppg_lag_1, ppg_lag_2, ppg_lag_3, ppg_lag_4, ppg_lag_5,
    ppg_lag_6, ppg_lag_7, eff_lag_1, eff_lag_2, eff_lag_3, eff_lag_4, eff_lag_5, eff_lag_6,
    eff_lag_7, dpr_lag_1, dpr_lag_2, dpr_lag_3, dpr_lag_4, dpr_lag_5, dpr_lag_6, dpr_lag_7
))
