SELECT batch_id, "Number", concat_ws(' ', date_time, log_level, multi_thread_id, message, stack_trace_01, stack_trace_02) AS display_text FROM failure_summaries
