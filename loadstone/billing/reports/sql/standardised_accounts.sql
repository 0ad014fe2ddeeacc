SELECT customer_id,
       nullif(trim(regexp_replace(account_name, '[ \t\r\n]+', ' ')), '') AS clean_name,
       lower(clean_name) AS name_key,
       substring_index(clean_name, ' ', 1) AS first_word,
       char_length(clean_name) AS n_chars,
       left(notes, 40) AS note_preview,
       concat_ws(' ', address.postcode, address.city) AS postal_label
FROM billing_accounts
