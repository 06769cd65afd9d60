SELECT * FROM refreshed_gold
