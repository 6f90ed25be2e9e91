SELECT batch_id, replace(message, '.', ' ') AS message_words, replace(stack_trace_01, '.', ' ') AS frame1_words,
       replace(stack_trace_02, '.', ' ') AS frame2_words FROM failure_summaries
