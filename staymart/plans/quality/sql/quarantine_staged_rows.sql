SELECT stage_id, batch_no, if(sound, 'unlabelled', 'unsound') AS verdict,
    coalesce(array_to_string(null_list, ','), '') AS null_columns,
    coalesce(array_to_string(overflow_list, ','), '') AS overflow_columns
FROM {{judged_rows}}
WHERE NOT loadable
