SELECT message_id, sent_at, dt, ticker FROM {{parsed_records}} WHERE is_valid AND dt IS NOT NULL
