WITH {{kept_draws}}
SELECT scenario, fit_id, network, chain, iteration, param, idx, value FROM kept
WHERE param IN ('miu', 'alpha', 'arcoef_phi', 'tau', 'miu_cov', 'factor_trend', 'betas',
                'betas_cov', 'factor_w', 'L_save')
