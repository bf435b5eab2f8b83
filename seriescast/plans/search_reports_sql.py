"""DuckDB SQL equivalents of the ``search_reports`` outputs that do not require sequential evaluation of trials."""

from seriescast.plans.run_reports_sql import (
    BEST_SEARCHES,
    LOSS_CURVES,
    TRIAL_RUNS,
    metric_sql,
    hyperparams_sql,
    tag_sql,
)

TRIALS = f"""
SELECT *, coalesce(status = 3 AND isfinite(score), false) AS complete
FROM (
    SELECT run_id, parent_run_id, ticker,
           (row_number() OVER (PARTITION BY parent_run_id ORDER BY start_ts, run_id) - 1)::INT AS trial_order,
           status, parent_status, {hyperparams_sql()}, {metric_sql("val_loss")} AS score
    FROM ({TRIAL_RUNS}) r
    JOIN (SELECT run_id AS parent_run_id, status AS parent_status, {tag_sql("ticker")} AS ticker FROM runs r)
        USING (parent_run_id)
)
"""

BEST_TRIALS = f"""
SELECT parent_run_id, ticker, count(*) OVER (PARTITION BY parent_run_id) AS n_complete, run_id, trial_order, score,
       hidden_size, num_layers, lr, batch_size
FROM ({TRIALS}) WHERE complete
QUALIFY row_number() OVER (PARTITION BY parent_run_id ORDER BY score, trial_order) = 1
"""

REPORTED_BEST_TRIALS = f"""
SELECT parent_run_id, ticker,
       if(regexp_full_match(claim, ' *-?[0-9]{{1,9}} *'), try_cast(claim AS INT), NULL) AS claimed_trial,
       trial_order AS winning_trial, claimed_loss, score AS winning_loss,
       (claimed_trial = trial_order) IS TRUE AS trial_agrees, (claimed_loss = score) IS TRUE AS loss_agrees,
       (s.hidden_size = w.hidden_size AND s.num_layers = w.num_layers AND s.lr = w.lr AND s.batch_size = w.batch_size)
           IS TRUE AS settings_agree
FROM ({BEST_TRIALS}) w
JOIN (
    SELECT run_id AS parent_run_id, {tag_sql("best_trial_number")} AS claim, {metric_sql("best_val_loss")} AS claimed_loss,
           {hyperparams_sql("best_")}
    FROM runs r WHERE status = 3
) s USING (parent_run_id)
"""

LEADERBOARD = f"""
SELECT s.ticker, stock_name, if(r.run_id IS NULL, 'FAILED', 'OK') AS status, r.run_id,
       {metric_sql("train_loss")} AS final_train_loss, score AS final_val_loss,
       if(score IS NULL, NULL, rank() OVER (ORDER BY score NULLS LAST)) AS place
FROM stocks s JOIN ({BEST_SEARCHES}) b USING (ticker) LEFT JOIN ({BEST_TRIALS}) r ON r.parent_run_id = b.run_id
"""

BEST_TRIALS_BY_BEST_EPOCH = f"""
SELECT parent_run_id, w.run_id AS last_epoch_winner, w.score AS last_epoch_loss, t.run_id AS best_epoch_winner,
       epoch AS best_epoch, val_loss AS best_epoch_loss, w.run_id <> t.run_id AS winner_changes
FROM ({BEST_TRIALS}) w JOIN ({TRIALS}) t USING (parent_run_id) JOIN ({LOSS_CURVES}) c ON c.run_id = t.run_id
WHERE complete AND isfinite(val_loss)
QUALIFY row_number() OVER (PARTITION BY parent_run_id ORDER BY val_loss, t.trial_order, epoch) = 1
"""

REFIT_GAPS = f"""
SELECT *, refit_rmse / nullif(trial_rmse, 0) AS rmse_ratio, refit_rmse > trial_rmse AS refit_worse
FROM (
    SELECT parent_run_id, run_id, if(isfinite(a), a, NULL) AS trial_rmse, if(isfinite(b), b, NULL) AS refit_rmse,
           if(isfinite(c), c, NULL) AS trial_r2, if(isfinite(d), d, NULL) AS refit_r2
    FROM (
        SELECT *, {metric_sql("final_rmse")} AS a, {metric_sql("best_model_rmse", "r.parent_run_id")} AS b,
               {metric_sql("final_r2")} AS c, {metric_sql("best_model_r2", "r.parent_run_id")} AS d
        FROM ({BEST_TRIALS}) r WHERE parent_run_id IN (SELECT run_id FROM runs WHERE status = 3)
    )
)
"""

HYPERPARAM_EFFECTS = f"""
SELECT t.num_layers, t.batch_size, if(t.lr < 0.001, 'low', 'high') AS lr_band, count(*) AS n_trials,
       count(*) FILTER (t.run_id = w.run_id) AS n_wins, median(t.score / w.score) FILTER (w.score > 0) AS median_ratio
FROM ({TRIALS}) t JOIN ({BEST_TRIALS}) w USING (parent_run_id)
WHERE complete AND t.lr + t.num_layers + t.batch_size IS NOT NULL
GROUP BY ALL
"""
