-- uses: imputed_features
SELECT repo, pr_number, label,
       coalesce((COLUMNS(* EXCLUDE (repo, pr_number, label))
                 - avg(COLUMNS(* EXCLUDE (repo, pr_number, label))) OVER ())
                / nullif(stddev_pop(COLUMNS(* EXCLUDE (repo, pr_number, label))) OVER (), 0), 0)
FROM imputed_features
