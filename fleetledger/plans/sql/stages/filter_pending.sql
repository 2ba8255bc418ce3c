SELECT * FROM {{stored_failures}} WHERE NOT has_email_been_sent_to_operator
